from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import overridden, read_raw_rows
from vitrine.llm import jobs
from vitrine.llm.mixing import mix_documents, plan_mix, word_count

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def count_words(text):
    return len((text or "").encode().split())


def redistribute_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        shares = {
            source: Fraction(
                remaining * weights[source], sum(map(weights.get, uncapped_sources))
            )
            for source in uncapped_sources
        }
        if not (
            capped := {
                source: 3 * sizes[source]
                for source in uncapped_sources
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
    return targets


def assert_budgets_are_met(plan, docs):
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for doc in docs:
        sizes[doc["source"]] += count_words(doc["text"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    expected_doc_sizes = Counter(
        (doc["doc_id"], count_words(doc["text"])) for doc in docs
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected_doc_sizes
    for row in plan:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(float(targets[source]), rel=1e-12),
        )
        full_epochs = int(targets[source] / (sizes[source] or 1))
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(3, full_epochs + 1) * row["size"]
        )
        sampled_words[source] += row["taken"]
        truncated_docs[source] += row["size"] and row["taken"] % row["size"] > 0
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5
        and truncated_docs[source] <= 1
        for source in sizes
    )


def test_job_meets_word_budget_for_each_source(spark, data_dir):
    assert_budgets_are_met(
        records(jobs.source_mix(spark, data_dir)), read_raw_rows(data_dir, "documents")
    )


def test_plan_handles_edge_cases_and_exhausted_sources_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "big", generate_text(doc_id, 40 + doc_id)) for doc_id in range(60)]
    rows += [
        (100 + n, source, generate_text(n, 300))
        for n, source in enumerate(["Z", "é", "\U0001d49c", None] * 2)
    ]
    rows += [
        (200, "bare", None),
        (201, "bare", " \t\n"),
        (202, "", "one two\x0bthree"),
        (203, "long", generate_text(0, 9000)),
    ]
    rows += [
        (None, "big", "a b"),
        (None, "big", "c d e"),
        rows[5],
        (6, "big", "same id"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "Size", "taken", "offset"
    )
    weights = jobs.rotating_weights(docs)
    plan = records(plan_mix(docs, weights, word_count(F.col("text"))))
    assert_budgets_are_met(plan, records(docs))
    assert extra_columns_preserved(plan)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan = records(
            plan_mix(
                create_df(spark, DOCUMENT_SCHEMA, rows[::-1], 1),
                weights,
                word_count(F.col("text")),
            )
        )
    assert Counter((row["text"], row["taken"]) for row in plan) == Counter(
        (row["text"], row["taken"]) for row in repartitioned_plan
    )


def test_plan_matches_sequential_allocation_in_hash_order(spark):
    def sort_key(doc_id):
        seed_hash = xxhash.xxh64_intdigest((7).to_bytes(4, "little"), 42)
        return (
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed_hash) >> 32,
            doc_id,
        )

    rows = [(n, "ab"[n % 4 == 0], generate_text(n, n % 17)) for n in range(300)] + [
        (300, "c", generate_text(0, 150_000))
    ]
    budgets = {"a": 700, "b": 1500, "c": 200_000}
    expected = Counter()
    for source, remaining in budgets.items():
        for doc_id, _, text in 3 * sorted(
            (row for row in rows if row[1] == source), key=lambda row: sort_key(row[0])
        ):
            sampled_words = min(remaining, count_words(text))
            expected[doc_id], remaining = (
                expected[doc_id] + sampled_words,
                remaining - sampled_words,
            )

    weights = create_df(spark, WEIGHT_SCHEMA, budgets.items())
    total = sum(budgets.values())
    plan = plan_mix(
        create_df(spark, DOCUMENT_SCHEMA, rows),
        weights,
        word_count(F.col("text")),
        total=total,
        seed=7,
    )
    assert dict(plan.select("doc_id", "taken").collect()) == expected


def test_redistributes_budget_of_source_without_words(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (1, "a", generate_text(1, 50)),
            (2, "b", None),
            (3, "c", generate_text(2, 70)),
        ],
    )
    plan = plan_mix(docs, jobs.rotating_weights(docs), word_count(F.col("text")))
    assert_budgets_are_met(records(plan), records(docs))


def test_mix_repeats_full_epochs_and_truncates_at_word_boundary(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a", " one\ttwo \n three four "), (2, "b", "unweighted"), (3, "a", None)],
    )
    weights = create_df(spark, WEIGHT_SCHEMA, [("a", 1.0), ("absent", 5.0)])
    assert sorted(
        map(
            tuple,
            mix_documents(
                docs.withColumn("n_chars", F.lit(99)), weights, total=11
            ).collect(),
        )
    ) == [
        (1, "a", " one\ttwo \n three", 16),
        (1, "a", " one\ttwo \n three four ", 99),
        (1, "a", " one\ttwo \n three four ", 99),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            create_df(spark, DOCUMENT_SCHEMA, []), create_df(spark, WEIGHT_SCHEMA, [])
        ).count()
        == 0
    )
