import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.llm.tokenizer_support import (
    EDGE_CASE_TEXTS,
    byte_ids,
    byte_library,
    own,
    piece_library,
)
from tests.support import read_raw_rows
from vitrine.llm import jobs, lockstep
from vitrine.llm.alignment import align_tokens, count_links, score_links
from vitrine.llm.jobs import BYTE_BPE, PIECE_BPE


def piece_bytes(number):
    piece = piece_library().id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def reference_alignment_groups(text):
    """Return a text's alignment groups as (A ids, B ids, end offset), split at offsets shared by both tokenizers."""
    if not text:
        return []
    a_ids = byte_ids(f" {text}")
    b_ids = piece_library().encode(text)
    if b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    a_index = {
        end: n
        for n, end in enumerate(
            accumulate(
                (len(byte_library(False).id_to_token(t)) for t in a_ids), initial=0
            )
        )
    }
    b_index = {
        end: n
        for n, end in enumerate(
            accumulate((len(piece_bytes(t)) for t in b_ids), initial=0)
        )
    }
    return [
        (
            a_ids[a_index[start] : a_index[end]],
            b_ids[b_index[start] : b_index[end]],
            end,
        )
        for start, end in pairwise(sorted(a_index.keys() & b_index.keys()))
    ]


def plain_links(groups):
    return Counter(
        (a_id, b_id) for a_ids, b_ids, _ in groups for a_id in a_ids for b_id in b_ids
    )


def format_reference_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group[:2])
        for group in groups
    )


def reference_scores(links_per_doc):
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    max_freqs = defaultdict(int)
    for (a_id, _), count in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], count)
    return [
        (
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_freqs[pair[0]]
            ),
            sum(count * doc_freqs[pair] for pair, count in links.items()),
        )
        for links in links_per_doc
    ]


def aligned(docs, **options):
    return align_tokens(docs, own(BYTE_BPE), own(PIECE_BPE), **options)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=30), max_size=6),
    st.sampled_from([2, 2048]),
)
def test_lockstep_merge_splits_at_shared_token_boundaries(documents, lane_tokens):
    """Each document lists which tokenizers have a boundary after each byte; both have one after the last byte."""
    documents = [[*document[:-1], "ab"] if document else [] for document in documents]
    boundaries = [boundary for document in documents for boundary in document]
    a_ends, b_ends = (
        np.array(
            [n for n, boundary in enumerate(boundaries, 1) if side in boundary], int
        )
        for side in "ab"
    )
    starts = np.cumsum(
        [0, *(sum("a" in boundary for boundary in document) for document in documents)]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lockstep, "LANE_TOKENS", lane_tokens)
        groups = lockstep.merge_in_lockstep(a_ends, b_ends, starts)
    shared_ends = [n for n, boundary in enumerate(boundaries, 1) if boundary == "ab"]
    assert (
        a_ends[groups.a_cut - 1].tolist()
        == b_ends[groups.b_cut - 1].tolist()
        == shared_ends
    )
    assert [*groups.a_from, len(a_ends)] == [0, *groups.a_cut] and [
        *groups.b_from,
        len(b_ends),
    ] == [0, *groups.b_cut]


def test_all_columns_match_reference_alignment_on_edge_cases(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "same text",
        "same text",
        generate_text(1, 30_000),
        "last",
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, [(None, text) for text in texts]),
        "Links",
        "aligned",
    )
    rows = records(aligned(docs))
    assert (
        len(rows) == len(texts)
        and extra_columns_preserved(rows)
        and "Links" not in rows[0]
    )
    for row in rows:
        groups = reference_alignment_groups(row["text"])
        a_ids, b_ids = (
            [token for group in groups for token in group[side]] for side in (0, 1)
        )
        assert (row["a_ids"], row["b_ids"], row["groups"]) == (
            a_ids,
            b_ids,
            format_reference_groups(groups),
        )
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (
            len(a_ids),
            len(b_ids),
            len(groups),
        )
        cumulative_counts = [
            accumulate([len(group[side]) for group in groups]) for side in (0, 1)
        ]
        assert [tuple(cut.values()) for cut in row["cuts"]] == list(
            zip(*cumulative_counts, (end for *_, end in groups))
        )
        links = [((link["a_id"], link["b_id"]), link["times"]) for link in row["links"]]
        assert links == sorted(plain_links(groups).items())
    assert [row["n_a"] for row in rows if "▁" in (row["text"] or "")] == [0]


def test_counts_large_group_without_materializing_links():
    a_ends = np.arange(2, 200_001, 2)
    b_ends = np.append(np.arange(1, 200_000, 2), 200_000)
    groups = lockstep.merge_in_lockstep(a_ends, b_ends, np.array([0, len(a_ends)]))
    links = lockstep.count_id_pairs(
        groups, np.full(len(a_ends), 7), b_ends % 2, np.zeros(1, int)
    )
    assert np.transpose(links).tolist() == [
        [0, 7, 0, 100_000],
        [0, 7, 1, 10_000_000_000],
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 12, 1_000_000])
def test_scores_match_reference_for_any_broadcast_limit(spark, broadcast_pairs):
    texts = [
        None,
        "",
        *["the same words"] * 5,
        *(f"the {generate_text(n % 7, 6)}" for n in range(12)),
        "naïve 12345",
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, enumerate(texts)), "n_best"
    )
    rows = sorted(
        records(score_links(aligned(docs, columns=["links"]), broadcast_pairs)),
        key=lambda r: r["doc_id"],
    )
    expected = reference_scores(
        [plain_links(reference_alignment_groups(text)) for text in texts]
    )
    assert [
        (row["n_links"], row["n_best"], row["count_sum"]) for row in rows
    ] == expected
    assert extra_columns_preserved(rows) and "links" not in rows[0]


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark):
    links = [[(1, 7, 9), (1, 8, 1)], [(1, 7, 1), (1, 8, 1), (1, 9, 5)], None]
    counts = count_links(
        create_df(
            spark, "links array<struct<a_id: int, b_id: int, times: long>>", zip(links)
        )
    )
    assert sorted(map(tuple, counts.collect())) == [
        (1, 7, 2, True),
        (1, 8, 2, True),
        (1, 9, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_links(aligned(create_df(spark, TEXT_SCHEMA, []))).collect() == []


def test_job_matches_reference_alignment(spark, small_data_dir):
    documents = read_raw_rows(small_data_dir, "documents")
    groups = [reference_alignment_groups(row["text"]) for row in documents]
    expected = [
        (
            row["doc_id"],
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            *scores,
            (
                sha256(format_reference_groups(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for row, doc_groups, scores in zip(
            documents, groups, reference_scores(list(map(plain_links, groups)))
        )
    ]
    assert sorted(
        map(tuple, jobs.token_alignment(spark, small_data_dir).collect())
    ) == sorted(expected)
