import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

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
from vitrine.llm.hashed_ngrams import HashedNgrams
from vitrine.llm.importance import importance_weights, resample
from vitrine.llm.radix_sort import radix_sort
from vitrine.storage import HadoopFileSystem, ScratchSpace

WEIGHTED_DOC_SCHEMA = "doc_id long, n_words long, weight long"


def gumbel_noise(doc_id, seed):
    hash_value = int(
        sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_weights(texts, target_texts, max_n=1, num_buckets=10_000):
    """Return the word count, feature count and importance weight of each text."""

    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def extract_features(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, max_n + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in extract_features(text))
        for corpus in (texts, target_texts)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    featurized = zip(map(tokenize, texts), map(extract_features, texts))
    return [
        (
            len(tokens),
            len(features),
            sum(map(log_ratios.get, features)) // (len(features) or 1),
        )
        for tokens, features in featurized
    ]


@pytest.mark.parametrize(
    ("values", "digit_bits", "passes"),
    [
        (range(-20, 20), 3, 3),
        ([-(2**63), -1, 0, 1, 2**40, 2**63 - 1], 22, 4),
        ([5], 16, 1),
    ],
)
def test_radix_sort_is_stable_with_one_pass_per_varying_digit(
    spark, values, digit_bits, passes
):
    rng = random.Random(1)
    rows = [
        (rng.randrange(2), 7, values[0] if n % 3 == 0 else rng.choice(values), n)
        for n in range(600)
    ]
    with ScratchSpace(spark, "test") as scratch:
        unsorted_df = create_df(
            spark, "major int, constant long, minor long, arrival long", rows
        )
        sorted_df, count = radix_sort(
            unsorted_df,
            ["major", "constant", "minor"],
            scratch,
            digit_bits,
            block_bits=5,
        )
        assert count == 600 and sorted(map(tuple, sorted_df.collect())) == [
            (*r, n) for n, r in enumerate(sorted(rows))
        ]
        assert len(HadoopFileSystem(spark).names(scratch.path)) == 1 + passes


def test_rows_with_equal_keys_are_numbered_consecutively(spark):
    with ScratchSpace(spark, "test") as scratch:
        sorted_df, _ = radix_sort(
            spark.range(9, numPartitions=3).selectExpr("id", "1 AS key"),
            ["key"],
            scratch,
        )
        assert all(row.id == row.place for row in sorted_df.collect())


@pytest.mark.parametrize(
    ("longest", "buckets", "target"),
    [(1, 10_000, ["Å b", None, generate_text(1, 50)]), (3, 7, [])],
)
def test_weights_match_reference_on_edge_cases(spark, longest, buckets, target):
    texts = [
        None,
        "",
        "?!",
        "ÅÄ Ab_aB\0ab 1,5",
        "İ K 🌿\xa0x",
        "å b",
        "å b",
        "y" * 99,
        generate_text(1, 30),
        generate_text(2, 50_000),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, enumerate(texts)), "Weight", "words", "gain"
    )
    weighted_df = importance_weights(
        docs,
        create_df(spark, TEXT_SCHEMA, enumerate(target)),
        HashedNgrams(longest, buckets),
    )
    assert re.findall("Exchange|ArrowEvalPython", get_physical_plan(weighted_df)) == [
        "ArrowEvalPython"
    ]
    rows = sorted(records(weighted_df), key=lambda row: row["doc_id"])
    actual = [(row["n_words"], row["n_features"], row["weight"]) for row in rows]
    assert actual == reference_weights(
        texts, target, longest, buckets
    ) and extra_columns_preserved(rows)


def test_resample_breaks_ties_by_smallest_id_and_never_selects_short_documents(spark):
    tied_rows = [
        (doc_id, 20, 500 - gumbel_noise(doc_id, 3))
        for doc_id in (2**62, None, 4, 4, -9)
    ]
    rows = [
        *tied_rows,
        (1, 19, 10**6),
        (2, 20, None),
        *((doc_id, 20, -(10**5)) for doc_id in range(10, 16)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, WEIGHTED_DOC_SCHEMA, rows), "place", "Rank"
    )
    result = records(resample(docs, 0.5, min_words=20, seed=3))
    sampled = sorted(
        (row["rank"], row["doc_id"], row["score"]) for row in result if row["rank"]
    )
    assert sampled == [
        (rank, doc_id, 500) for rank, doc_id in enumerate([-9, 4, 4, 2**62, None], 1)
    ]
    assert len(result) == len(rows) and extra_columns_preserved(result)


def test_resample_handles_empty_input_and_rejects_invalid_share(spark):
    weighted_df = importance_weights(
        create_df(spark, TEXT_SCHEMA, []), create_df(spark, TEXT_SCHEMA, [(1, "a")])
    )
    assert resample(weighted_df, 0.5).collect() == []
    with pytest.raises(ValueError, match="share"):
        resample(weighted_df, 10)


def test_job_sample_matches_reference_ranking(spark, data_dir):
    documents = read_raw_rows(data_dir, "documents")
    target_texts = [row["text"] for row in read_raw_rows(data_dir, "benchmark")]
    weights = dict(
        zip(
            (row["doc_id"] for row in documents),
            reference_weights([r["text"] for r in documents], target_texts),
        )
    )
    scores = {
        doc_id: weight + gumbel_noise(doc_id, 2024)
        for doc_id, (*_, weight) in weights.items()
    }
    ranked_ids = sorted(
        (doc_id for doc_id in scores if weights[doc_id][0] >= 20),
        key=lambda doc_id: (-scores[doc_id], doc_id),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(ranked_ids[: len(ranked_ids) // 10], 1)
    }
    expected = [
        (doc_id, *weights[doc_id][1:], scores[doc_id], ranks.get(doc_id))
        for doc_id in sorted(scores)
    ]
    assert (
        ranks
        and sorted(map(tuple, jobs.importance_sample(spark, data_dir).collect()))
        == expected
    )
