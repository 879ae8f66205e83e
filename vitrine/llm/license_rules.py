"""Sentence patterns for the licence scanner, and the rules that map sequences of them to licences."""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A named sentence regex. `pattern` is matched against lowercase words separated by single spaces.

    `cues` lists `|`-separated prefilter keywords. Every match must contain one, as text without any is skipped.
    """

    name: str
    cues: str
    pattern: str


class LicenseRule(NamedTuple):
    """A licence and the names of the sentence patterns that must match, in order and close together.

    In `sequence`, a trailing `?` makes a name optional, and `...` matches any amount of intervening text.
    """

    license: str
    category: str
    sequence: str


# Categories in ascending precedence, for texts with multiple licences. A bare reservation of
# rights ranks lowest, because open licences commonly begin with one.
CATEGORIES = tuple(
    "reserved public-domain permissive weak-copyleft copyleft no-derivatives non-commercial".split()
)

# Maps meaningful punctuation, as in `License: MIT` and `GPL-2.0+`, to equivalent words.
SHORTHANDS = {r"\blicen[sc]e\"?\s*:": "license identifier ", r"(?<=\d)\+": " or later"}

_NOT = r"\b(?:not|never|cannot|t|no longer)"
_HEDGE = r"(?:be|been|being|yet|now|ever|\w{3,12}ly)"
# Also exclude compatibility clauses, which describe combining "with a work licensed under" another licence.
_NOT_NEGATED = (
    rf"(?<!{_NOT} )(?<!{_NOT} {_HEDGE} )(?<!{_NOT} {_HEDGE} {_HEDGE} )(?<!with a work )"
)
_GRANTED = (
    rf"(?:{_NOT_NEGATED}(?:licen[sc]ed|released|distributed|published|provided|available|modify (?:it|this \w+))"
    r" under(?: the terms of)?|licen[sc]e identifier)"
)
_PUBLISHER = "(?: as published by the free software foundation)?"
_VERSION = (
    r"(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_OR_LATER = rf"(?: 0)?(?: of the licen[sc]e)?{_PUBLISHER} or (?:at your option )?(?:any )?(?:later|newer|higher)"

# Tokens allowed between a grant phrase and a licence title: other titles, their versions, and list connectors.
_TITLE = (
    r"(?:gnu )?(?:(?:lesser |library |affero )?general public|free documentation|[al]?gpl(?:v?\d)?|gfdl)"
    r"|mit|expat|isc|zlib|(?:new |simplified |0)?bsd|apache(?: software)?|(?:mozilla|eclipse) public|[me]pl"
    r"|boost software|bsl|open database|odbl|unlicense|cc0|cc by(?: nc)?(?: sa| nd)?"
)
_CONNECTOR = r"and|or|either|both|of|the|an?|terms|under|licen[sc]es?|version|v?\d+|v|clause|only|later"
_UNKNOWN_TITLE = r"\w+(?=(?: \d+){0,3}(?: licen[sc]e)? (?:and|or)\b)|with(?: \w+){1,3} (?:exception|note)"
_LICENSE_LIST = rf"(?: (?>(?:{_TITLE}|{_CONNECTOR}|{_UNKNOWN_TITLE})\b)){{0,40}}?"


def _grant_sentence(name: str, title: str) -> SentencePattern:
    """Build a pattern for a licence grant that names `title`, alone or in a list of licences."""
    return SentencePattern(
        name, "under|licen", f"{_GRANTED}{_LICENSE_LIST} (?:{title})"
    )


def _gnu_sentences(
    name: str, acronym: str, variant: str, version: str | None = None
) -> list[SentencePattern]:
    """Build the patterns for a GNU licence, or for its unversioned notice if `version` is None.

    The version may appear before or after the title, with or without an "or later" clause.
    """
    title = (
        rf"(?:gnu )?(?:{variant}general public licen[sc]e(?: {acronym})?+|{acronym})"
    )
    if version is None:
        return [
            _grant_sentence(
                f"{name}_notice",
                rf"(?<!\d of the ){title}(?! ?(?:licen[sc]e )?{_VERSION}\d)",
            )
        ]
    versioned_title = rf"(?:{title} ?(?:licen[sc]e )?{_VERSION}{version}|version {version} of the {title})"
    return [
        _grant_sentence(f"{name}_notice", f"{versioned_title}(?!{_OR_LATER})"),
        _grant_sentence(f"{name}_or_later", versioned_title + _OR_LATER),
        SentencePattern(
            f"{name}_text",
            "licen",
            rf"gnu {variant}general public license version {version}(?: \d+)? \w+ \d{{4}}",
        ),
    ]


def _creative_commons_sentence(*terms: str) -> SentencePattern:
    """Build a pattern for a Creative Commons Attribution licence with exactly these additional terms.

    The licence's short code or URL also matches without a grant phrase.
    """
    term_patterns = {
        "nc": "(?:nc|non ?commercial)",
        "sa": "(?:sa|share ?alike)",
        "nd": "(?:nd|no ?deriv(?:ative)?s)",
    }
    title = " ".join(
        [
            "(?:creative commons|cc) (?:by|attribution)",
            *(term_patterns[term] for term in terms),
        ]
    )
    code = " ".join(["(?:cc|creativecommons org licenses) by", *terms]) + (
        "" if terms else r"(?= \d \d)"
    )
    notice = rf"{_grant_sentence('', title).pattern}|(?<!under )(?<!under a )(?<!under the )(?<!{_NOT} ){code}"
    keywords = "under|licen|cc by|cc-by|cc_by"
    any_term = "|".join(term_patterns.values())
    return SentencePattern(
        "_".join(["cc_by", *terms]), keywords, rf"(?:{notice})(?! (?:{any_term})\b)"
    )


# Wording is taken from the public licence texts and their recommended notices.
SENTENCES = (
    SentencePattern("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    SentencePattern("rights_reserved", "reserved", "all rights reserved"),
    _grant_sentence("mit_notice", "mit|expat"),
    SentencePattern(
        "mit_grant",
        "permi",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit_keep_notice",
        "permi",
        "copyright notice and this permission notice .{0,40}shall be included",
    ),
    SentencePattern(
        "as_is",
        "warrant",
        "is provided as is (?:without warranty|and the author disclaims all warranties)",
    ),
    SentencePattern(
        "isc_grant",
        "permi",
        "permission to use copy modify and (?:or )?distribute this software for any",
    ),
    SentencePattern(
        "isc_keep_notice",
        "permi",
        "copyright notice and this permission notice appear in all copies",
    ),
    _grant_sentence("bsd_2_notice", "bsd 2 clause|2 clause bsd|simplified bsd"),
    _grant_sentence("bsd_3_notice", "bsd 3 clause|3 clause bsd|new bsd"),
    SentencePattern(
        "bsd_grant",
        "permi",
        "use in source and binary forms with or without modification are permitted",
    ),
    SentencePattern(
        "bsd_source",
        "copyright",
        "redistributions of source code must retain the above copyright notice",
    ),
    SentencePattern(
        "bsd_binary",
        "copyright",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    SentencePattern(
        "bsd_advertising",
        "software",
        "all advertising materials mentioning features or use of this software",
    ),
    SentencePattern(
        "bsd_no_endorsement",
        "software",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern(
        "bsd_as_is",
        "warrant",
        "software is provided by .{1,120} as is and any express or implied warranties",
    ),
    _grant_sentence(
        "apache_2_notice", f"apache (?:software )?(?:licen[sc]e )?{_VERSION}2"
    ),
    SentencePattern(
        "apache_compliance",
        "licen",
        "you may not use this file except in compliance with the license",
    ),
    SentencePattern("apache_copy", "licen", "you may obtain a copy of the license at"),
    _grant_sentence("mpl_2_notice", f"(?:mozilla public licen[sc]e|mpl) {_VERSION}2"),
    SentencePattern(
        "mpl_2_terms",
        "licen",
        "is subject to the terms of the mozilla public license v 2 0",
    ),
    SentencePattern(
        "mpl_1_1_terms",
        "licen",
        "are subject to the mozilla public license version 1 1",
    ),
    _grant_sentence("epl_1_notice", f"(?:eclipse public licen[sc]e|epl) {_VERSION}1"),
    _grant_sentence("epl_2_notice", f"(?:eclipse public licen[sc]e|epl) {_VERSION}2"),
    _grant_sentence("boost_notice", "boost software licen[sc]e|bsl 1 0"),
    _grant_sentence("zlib_notice", "zlib"),
    SentencePattern(
        "zlib_grant",
        "permi",
        "permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern(
        "zlib_origin",
        "software",
        "the origin of this software must not be misrepresented",
    ),
    SentencePattern(
        "zlib_altered",
        "altered",
        "altered source versions must be plainly marked as such",
    ),
    _grant_sentence("odbl_notice", "open database licen[sc]e|odbl"),
    _grant_sentence("gfdl_notice", "gnu free documentation licen[sc]e|gfdl"),
    SentencePattern(
        "gnu_free_software", "software", "is free software you can redistribute it"
    ),
    *_gnu_sentences("gpl_2", "gpl", "", "2"),
    *_gnu_sentences("gpl_3", "gpl", "", "3"),
    *_gnu_sentences("gpl", "gpl", ""),
    *_gnu_sentences("lgpl_2", "lgpl", "(?:lesser|library) ", r"2(?! 1\b)"),
    *_gnu_sentences("lgpl_2_1", "lgpl", "lesser ", "2 1"),
    *_gnu_sentences("lgpl_3", "lgpl", "lesser ", "3"),
    *_gnu_sentences("lgpl", "lgpl", "(?:lesser|library) "),
    *_gnu_sentences("agpl_3", "agpl", "affero ", "3"),
    *_gnu_sentences("agpl", "agpl", "affero "),
    SentencePattern(
        "gnu_how_to_apply",
        "these terms",
        "how to apply these terms to your new (?:programs|libraries)",
    ),
    _creative_commons_sentence(),
    _creative_commons_sentence("sa"),
    _creative_commons_sentence("nd"),
    _creative_commons_sentence("nc"),
    _creative_commons_sentence("nc", "sa"),
    _creative_commons_sentence("nc", "nd"),
    _grant_sentence("cc_zero", "cc0|(?:creative commons|cc) (?:zero|cc0)"),
    SentencePattern(
        "unlicense",
        "software",
        "free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "dedication",
        "domain",
        "(?:is|are|been) (?:hereby )?(?:dedicated to|placed in(?:to)?) the public domain",
    ),
)

_GNU_LICENSES = (
    ("GPL-2.0", "copyleft", "gpl_2"),
    ("GPL-3.0", "copyleft", "gpl_3"),
    ("AGPL-3.0", "copyleft", "agpl_3"),
    ("LGPL-2.0", "weak-copyleft", "lgpl_2"),
    ("LGPL-2.1", "weak-copyleft", "lgpl_2_1"),
    ("LGPL-3.0", "weak-copyleft", "lgpl_3"),
)

# Licences by SPDX identifier. A rule consumes the sentences it matches, so longer variants must come first.
RULES = (
    # The full licence text does not imply "or later"; the notice in its appendix is only an example.
    *(
        LicenseRule(
            name, category, f"{prefix}_text ... gnu_how_to_apply ... {prefix}_or_later"
        )
        for name, category, prefix in _GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, f"{prefix}_text")
        for name, category, prefix in _GNU_LICENSES
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising ... bsd_no_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_no_endorsement bsd_as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_as_is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_notice"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_notice"),
    LicenseRule("MIT", "permissive", "mit_grant mit_keep_notice as_is?"),
    LicenseRule("MIT", "permissive", "mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant isc_keep_notice as_is?"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_2_notice apache_compliance? apache_copy?"
    ),
    LicenseRule("BSL-1.0", "permissive", "boost_notice"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin zlib_altered"),
    LicenseRule("Zlib", "permissive", "zlib_notice"),
    LicenseRule("MPL-1.1", "weak-copyleft", "mpl_1_1_terms"),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl_2_terms"),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl_2_notice"),
    LicenseRule("EPL-1.0", "weak-copyleft", "epl_1_notice"),
    LicenseRule("EPL-2.0", "weak-copyleft", "epl_2_notice"),
    *(
        LicenseRule(
            f"{name}-or-later", category, f"gnu_free_software? {prefix}_or_later"
        )
        for name, category, prefix in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"{name}-only", category, f"gnu_free_software? {prefix}_notice")
        for name, category, prefix in _GNU_LICENSES
    ),
    # An unversioned GNU notice permits any version of the licence.
    LicenseRule("GPL-1.0-or-later", "copyleft", "gnu_free_software? gpl_notice"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "gnu_free_software? agpl_notice"),
    LicenseRule("LGPL-2.0-or-later", "weak-copyleft", "gnu_free_software? lgpl_notice"),
    LicenseRule("GFDL", "copyleft", "gfdl_notice"),
    LicenseRule("ODbL-1.0", "copyleft", "odbl_notice"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY-ND", "no-derivatives", "cc_by_nd"),
    LicenseRule("CC-BY-NC", "non-commercial", "cc_by_nc"),
    LicenseRule("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
    LicenseRule("CC0-1.0", "public-domain", "cc_zero"),
    LicenseRule("Unlicense", "public-domain", "unlicense as_is?"),
    LicenseRule("Public-Domain", "public-domain", "dedication"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
