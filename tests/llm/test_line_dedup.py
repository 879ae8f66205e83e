import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
    words,
)
from tests.support import read_raw_rows
from vitrine.llm import jobs, suffix_array
from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.suffix_array import common_prefixes, rank_suffixes
from vitrine.storage import ScratchSpace


def brute_force_line_dedup(texts, min_chars=150, min_lines=1, common_copies=None):
    """Remove repeated runs of lines that meet the thresholds, extending each to its longest earlier match."""
    line_counts = Counter(
        line.strip(" \t\r")
        for text in texts.values()
        for line in (text or "").split("\n")
    )
    doc_counts = Counter((text or "").strip(" \t\r\n") for text in texts.values())

    def meets_threshold(run):
        if common_copies is None:
            return sum(map(len, run)) >= min_chars
        line = run[0]
        return (
            len(run) > 1
            or line_counts[line] >= common_copies
            or doc_counts[line] > 1
            or line_counts[line] * len(line) >= min_chars
        )

    seen, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        nonblank_lines, removed_indices = [
            lines[index].strip(" \t\r") for index in nonblank_indices
        ], set()
        for start in range(len(nonblank_lines)):
            ends = range(start + min_lines, len(nonblank_lines) + 1)
            if end := next(
                (end for end in ends if meets_threshold(nonblank_lines[start:end])),
                None,
            ):
                if occurrences := seen.setdefault(tuple(nonblank_lines[start:end]), []):
                    length = max(
                        len(commonprefix([source[index:], nonblank_lines[start:]]))
                        for source, index in occurrences
                    )
                    removed_indices.update(
                        range(
                            nonblank_indices[start],
                            nonblank_indices[start + length - 1] + 1,
                        )
                    )
                occurrences.append((nonblank_lines, start))
        deduplicated[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)
    return deduplicated


def cleaned(result):
    return {
        row["doc_id"]: (row["text"], row["removed_lines"]) for row in records(result)
    }


@pytest.mark.parametrize("doublings", [1, 3])
def test_suffix_ranks_and_common_prefix_lengths_match_brute_force(
    spark, monkeypatch, doublings
):
    monkeypatch.setattr(suffix_array, "DOUBLINGS_PER_SORT", doublings)
    rng = random.Random(1)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(12)] + [
        [1] * 15,
        [1] * 12,
        [2, 1] * 6,
    ]
    rows = [
        (doc, pos, sequence[pos], len(sequence) - pos)
        for doc, sequence in enumerate(sequences)
        for pos in range(len(sequence))
    ]
    with ScratchSpace(spark, "test") as scratch:
        suffixes = rank_suffixes(
            create_df(spark, "doc long, pos int, symbol long, left int", rows), scratch
        )
        sorted_rows = sorted(records(suffixes), key=lambda row: row["ranks"])
        suffix_values = [sequences[row["doc"]][row["pos"] :] for row in sorted_rows]
        assert len(sorted_rows) == len(rows) and suffix_values == sorted(suffix_values)
        assert [a["ranks"] == b["ranks"] for a, b in pairwise(sorted_rows)] == [
            a == b for a, b in pairwise(suffix_values)
        ]

        suffix_type = (
            "struct<doc: long, pos: int, left: int, ranks: array<array<long>>>"
        )
        unequal_pairs = [
            (index, a, b)
            for index, (a, b) in enumerate(pairwise(sorted_rows))
            if a["ranks"] != b["ranks"]
        ]
        prefix_lengths = common_prefixes(
            create_df(
                spark, f"index long, a {suffix_type}, b {suffix_type}", unequal_pairs
            ),
            suffixes,
            scratch,
        )
        assert dict(prefix_lengths.collect()) == {
            index: len(commonprefix(suffix_values[index : index + 2]))
            for index, _, _ in unequal_pairs
        }


def test_overlapping_periodic_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(2)
    line_pool = ["a", "bb", " bb\r", "cccc", "ddddddddd", "", "  "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))) for _ in range(120)
    ]
    texts += [None, "", "\n\n", "same\n" * 300, "same\n" * 275 + "a", texts[7]]
    texts.append("\n".join(words("long", 20_000)) + "\nsame" * 3)
    texts_by_id = dict(enumerate(texts, -3))
    result = dedup_lines(
        create_df(spark, TEXT_SCHEMA, texts_by_id.items()), min_chars=8, min_lines=2
    )
    assert cleaned(result) == brute_force_line_dedup(texts_by_id, 8, 2)


@pytest.mark.parametrize("min_chars", [1, 9])
def test_mixed_line_lengths_match_brute_force_with_single_line_runs(
    spark, as_if_large, min_chars
):
    rng = random.Random(min_chars)
    line_pool = ["a", "b", "cc", "dddd", "eeeeeeeee", "ffffffffffff", ""]
    texts = dict(
        enumerate(
            "\n".join(rng.choices(line_pool, k=rng.randint(0, 20))) for _ in range(80)
        )
    )
    result = dedup_lines(
        create_df(spark, TEXT_SCHEMA, texts.items()), min_chars=min_chars
    )
    assert cleaned(result) == brute_force_line_dedup(texts, min_chars)


def test_job_removes_short_duplicates_but_keeps_rare_short_lines(
    spark, as_if_large, tmp_path
):
    texts = {
        n: f"{generate_text(n, 3)}\nHome\n{generate_text(n + 100, 3)}"
        for n in range(20)
    }
    expected = {
        n: (f"{generate_text(n, 3)}\n{generate_text(n + 100, 3)}", 1)
        for n in range(1, 20)
    }
    texts |= {
        20: "a\nred\n\ngreen\nb",
        21: "c\nred\n\ngreen\nd",
        22: "Sold out.",
        23: "Sold out.",
    }
    expected |= {21: ("c\nd", 3), 23: ("", 1)}
    texts |= {n: f"{n}\n{generate_text('footer', 6)}" for n in (24, 25, 26)}
    expected |= {25: ("25", 1), 26: ("26", 1)}
    texts |= {27: "e\nYes.\nf", 28: "g\nYes.\nh", 29: "Yes."}
    create_df(spark, TEXT_SCHEMA, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    unchanged = {n: (text, 0) for n, text in texts.items()}
    assert (
        cleaned(jobs.deduplicated_lines(spark, str(tmp_path))) == unchanged | expected
    )


def test_duplicate_is_fully_removed_when_prefix_first_occurs_in_another_document(spark):
    prefix = generate_text(1, 30)
    texts = {
        1: f"{prefix}\nother",
        2: f"{prefix}\nshort\n\nlines",
        3: f"{prefix}\nshort\n\nlines",
    }
    result = cleaned(dedup_lines(create_df(spark, TEXT_SCHEMA, texts.items())))
    assert result == {1: (texts[1], 0), 2: ("short\n\nlines", 1), 3: ("", 4)}


def test_removed_runs_record_deterministic_source_with_null_and_duplicate_ids(spark):
    passage = f"{generate_text(1, 10)}\n\n{generate_text(2, 10)}"
    rows = [
        (4, passage),
        (4, passage),
        (None, passage),
        (9, f"top\n{passage}\nend"),
        (2, generate_text(1, 10)),
    ]
    result = records(
        dedup_lines(
            with_conflicting_columns(
                create_df(spark, TEXT_SCHEMA, rows), "runs", "removed_lines"
            )
        )
    )
    assert extra_columns_preserved(result)
    runs_per_row = [
        [tuple(run.values()) for run in row["removed_runs"]] for row in result
    ]
    assert Counter(
        (row["doc_id"], row["text"], *runs) for row, runs in zip(result, runs_per_row)
    ) == {
        (4, passage): 2,
        (None, "", (0, 2, 4)): 1,
        (9, "top\nend", (1, 3, 4)): 1,
        (2, generate_text(1, 10)): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        dedup_lines(create_df(spark, TEXT_SCHEMA, []))
        .select(F.size("removed_runs"))
        .collect()
        == []
    )


def test_job_matches_brute_force(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_raw_rows(small_data_dir, "documents")
    }
    expected = brute_force_line_dedup(texts, common_copies=jobs.BOILERPLATE_COPIES)
    assert any(removed_count for _, removed_count in expected.values())
    assert cleaned(jobs.deduplicated_lines(spark, small_data_dir)) == expected
