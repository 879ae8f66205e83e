import random

import pytest
import regex

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_raw_rows
from vitrine.llm import jobs
from vitrine.llm.license_rules import (
    RULES,
    SENTENCES,
    SHORTHANDS,
    LicenseRule,
    SentencePattern,
)
from vitrine.llm.licenses import MAX_SKIPPED, PARAGRAPH_END, SENTENCE_END, scan_licenses

# Synthetic license notices with fictional copyright holders.
BSD_GRANT = """ * Copyright (c) 2011 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
GNU = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation{}."""
OR_LATER_CLAUSE = (
    ", either version 3 of the License, or (at your option) any later version"
)
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these restrictions:
1. The origin of this software must not be misrepresented. 2. Altered source versions must be plainly marked as such."""
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble\n
You may combine any covered work with a work licensed under version 3 of the GNU Affero General Public License.\n
How to Apply These Terms to Your New Programs\n\nAttach these notices.\n\n{GNU.format("", OR_LATER_CLAUSE)}"""

MULTI_LICENSE_CASES = {
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0-only", "MIT"],
    "SPDX-License-Identifier: (X11 OR GPL-2.0+ WITH Linux-syscall-note) AND LGPL-3.0-or-later": [
        "GPL-2.0-or-later",
        "LGPL-3.0-or-later",
    ],
    "Dual licensed under the MIT and GPL licenses.": ["GPL-1.0-or-later", "MIT"],
    "Available under the MIT, BSD-3-Clause or Apache 2.0 license.": [
        "Apache-2.0",
        "BSD-3-Clause",
        "MIT",
    ],
    "Released under the MIT license and compatible with the GPL.": ["MIT"],
    GPL_TEXT: ["GPL-3.0"],
}

CASES = {
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ("GPL-3.0-only", "copyleft"),
    "This code is not currently licensed under the MIT license.": (None, "none"),
    "It isn't available under CC BY-NC 4.0. Send a cc by post.": (None, "none"),
    "Photo by Ann, CC BY-NC 4.0.": ("CC-BY-NC", "non-commercial"),
    "See https://creativecommons.org/licenses/by-nc/4.0/": (
        "CC-BY-NC",
        "non-commercial",
    ),
    GNU.format("", "; version 2")
    + "\n\nRequires Python version 3 or later.": ("GPL-2.0-only", "copyleft"),
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n0. Definitions.": (
        "LGPL-3.0",
        "weak-copyleft",
    ),
    f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}\nAn unrelated paragraph.\n\n{BSD_BINARY_CLAUSE}": (
        "All-Rights-Reserved",
        "reserved",
    ),
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ("BSD-2-Clause", "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_NO_ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ("All-Rights-Reserved", "reserved"),
    BSD_BINARY_CLAUSE: (None, "unknown"),
    GNU.format("", OR_LATER_CLAUSE): ("GPL-3.0-or-later", "copyleft"),
    GNU.format("Lesser ", "; version 2.1"): ("LGPL-2.1-only", "weak-copyleft"),
    "// SPDX-License-Identifier: GPL-2.0-or-later": ("GPL-2.0-or-later", "copyleft"),
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "MPL-2.0",
        "weak-copyleft",
    ),
    "Text is available under a Creative Commons Attribution-ShareAlike licence": (
        "CC-BY-SA",
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Photos are licensed under CC BY-NC-ND 4.0.": (
        "CC-BY-NC-ND",
        "non-commercial",
    ),
    f"{generate_text(1, 200_000)} Licensed under CC-BY 4.0": ("CC-BY", "permissive"),
    "// SPDX-License-Identifier: GPL-2.0+": ("GPL-2.0-or-later", "copyleft"),
    "Released under the GNU General Public License, version 2 or later.": (
        "GPL-2.0-or-later",
        "copyleft",
    ),
    "Distributed under version 2 of the GNU General Public License.": (
        "GPL-2.0-only",
        "copyleft",
    ),
    "Licensed under the GNU General Public License (GPL), v3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "This file is licensed under the GNU General Public License.": (
        "GPL-1.0-or-later",
        "copyleft",
    ),
    "Available under the AGPL.": ("AGPL-3.0-or-later", "copyleft"),
    GNU.format("Library ", "; version 2"): ("LGPL-2.0-only", "weak-copyleft"),
    GNU.format("Lesser ", ""): ("LGPL-2.0-or-later", "weak-copyleft"),
    "Title: Lichens\nLicense: CC BY-NC 4.0": ("CC-BY-NC", "non-commercial"),
    '{"name": "lichen", "license": "Apache-2.0"}': ("Apache-2.0", "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        "BSL-1.0",
        "permissive",
    ),
    "You may modify this document under the terms of the GNU Free Documentation License": (
        "GFDL",
        "copyleft",
    ),
    "The map is made available under the Open Database License.": (
        "ODbL-1.0",
        "copyleft",
    ),
    ZLIB: ("Zlib", "permissive"),
    "This work is hereby dedicated to the public domain.": (
        "Public-Domain",
        "public-domain",
    ),
    "This work is not placed in the public domain.": (None, "none"),
    "This is not licensed under the MIT License.": (None, "none"),
    "She studied at MIT under the Apache flag and has a driving license.": (
        None,
        "none",
    ),
    "": (None, "none"),
    None: (None, "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, [(None, text) for text in [*CASES, None]]),
        "License",
    )
    rows = records(scan_licenses(docs))
    assert len(rows) == len(CASES) + 1 and extra_columns_preserved(rows)
    return {row["text"]: row for row in rows}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_governing_license_and_category(scanned, text):
    assert (scanned[text]["license"], scanned[text]["license_category"]) == CASES[text]


def test_earlier_rule_consumes_matched_sentences(scanned):
    row = scanned[
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_NO_ENDORSEMENT_CLAUSE
    ]
    assert row["licenses"] == ["All-Rights-Reserved", "BSD-3-Clause"]
    sentences = (
        "copyright rights_reserved bsd_grant bsd_source bsd_binary bsd_no_endorsement"
    )
    assert row["license_sentences"] == sentences.split()


def test_gnu_notice_matches_exactly_one_version(scanned):
    notices = (
        row
        for text, row in scanned.items()
        if text not in MULTI_LICENSE_CASES and "GPL" in (row["license"] or "")
    )
    assert all(len(row["licenses"]) == 1 for row in notices)


def test_detects_all_listed_licenses_and_ignores_incidental_mentions(spark):
    rows = records(
        scan_licenses(create_df(spark, TEXT_SCHEMA, enumerate(MULTI_LICENSE_CASES)))
    )
    assert {row["text"]: row["licenses"] for row in rows} == MULTI_LICENSE_CASES


def reference_license_scan(text):
    """Locate known sentences, then apply the rules in order, consuming each matched sequence."""
    sentence_matches, position = [], 0
    for paragraph in regex.split(PARAGRAPH_END, text.lower()):
        previous_count = len(sentence_matches)
        for sentence in regex.split(SENTENCE_END, paragraph):
            for shorthand, replacement in [
                *SHORTHANDS.items(),
                (r"[^\p{L}\p{N}]+", " "),
            ]:
                sentence = regex.sub(shorthand, replacement, sentence)
            pattern_matches = (
                (regex.search(rf"\b(?:{pattern})\b", sentence), name)
                for name, _, pattern in SENTENCES
            )
            names = [
                name
                for _, name in sorted(
                    (match.start(), name) for match, name in pattern_matches if match
                )
            ]
            sentence_matches += [(name, position) for name in names]
            position += not names
        position += (MAX_SKIPPED + 1) * (len(sentence_matches) == previous_count)

    def find_match_end(steps, index, previous_position):
        if not steps:
            return index
        if steps[0] == "...":
            search_end = next(
                (
                    n
                    for n in range(index, len(sentence_matches))
                    if sentence_matches[n][0] == "used"
                ),
                len(sentence_matches),
            )
            return next(
                filter(
                    None,
                    (
                        find_match_end(steps[1:], n, None)
                        for n in range(index, search_end)
                    ),
                ),
                None,
            )
        name, position = (
            sentence_matches[index] if index < len(sentence_matches) else (None, 0)
        )
        is_match = name == steps[0].rstrip("?") and (
            previous_position is None or position - previous_position <= MAX_SKIPPED
        )
        return (
            is_match
            and find_match_end(steps[1:], index + 1, position)
            or steps[0].endswith("?")
            and find_match_end(steps[1:], index, previous_position)
        )

    licenses = set()
    for rule in RULES:
        for start, _ in enumerate(sentence_matches):
            if end := find_match_end(rule.sequence.split(), start, None):
                sentence_matches[start:end] = [("used", 0)]
                licenses.add(rule.license)
    return sorted(licenses)


def test_shuffled_notices_match_reference_scan(spark):
    rng = random.Random(9)
    notices = [
        text for text in [*CASES, *MULTI_LICENSE_CASES] if text and len(text) < 2000
    ]
    separators = [
        " ",
        "\n\n",
        " Aside. ",
        " One. Two. Three. Four. ",
        "\n\nOther matter\n\n",
    ]
    parts_per_doc = (
        [
            *rng.sample(notices, 2),
            *[
                BSD_GRANT,
                BSD_SOURCE_CLAUSE,
                BSD_BINARY_CLAUSE,
                BSD_NO_ENDORSEMENT_CLAUSE,
            ][: n % 5],
        ]
        for n in range(80)
    )
    texts = [
        "".join(part + rng.choice(separators) for part in parts)
        for parts in parts_per_doc
    ]
    rows = records(scan_licenses(create_df(spark, TEXT_SCHEMA, enumerate(texts))))
    assert {row["text"]: row["licenses"] for row in rows} == {
        text: reference_license_scan(text) for text in texts
    }


def test_custom_rules_and_empty_input(spark):
    sentences = [SentencePattern("staff_only", "staff", "for staff only")]
    docs = create_df(spark, TEXT_SCHEMA, [(1, "For STAFF only!")])
    rules = [LicenseRule("House", "reserved", "staff_only")]
    assert (
        scan_licenses(docs, sentences=sentences, rules=rules).first().license == "House"
    )
    assert scan_licenses(create_df(spark, TEXT_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="unknown sentences"):
        scan_licenses(docs, sentences=sentences)


def test_job_detects_all_notices_without_shuffle(spark, data_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: " ".join(
            sorted(name for notice, name in notices.items() if notice in row["text"])
        )
        for row in read_raw_rows(data_dir, "documents")
    }
    result = jobs.document_licenses(spark, data_dir)
    assert {
        row["doc_id"]: row["licenses"] for row in records(result)
    } == expected and any(expected.values())
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)
