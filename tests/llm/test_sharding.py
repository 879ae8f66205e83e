import hashlib
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    records,
    with_conflicting_columns,
)
from tests.support import read_raw_rows
from vitrine.llm import jobs
from vitrine.llm.sharding import FeistelPermutation, assign_shards, write_shards


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions) == list(permutation.inverse(positions)) == list(range(size))
    )


def reference_shuffle_position(index, size, seed):
    """Permute one index with eight Feistel rounds and the SplitMix64 finaliser, cycle-walking until in range."""
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, 2**half_bits)
        for key in struct.unpack(
            "<8Q", hashlib.shake_128(str(seed).encode()).digest(64)
        ):
            mixed = right ^ key
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % 2**half_bits
        if (index := right * 2**half_bits + left) < size:
            return index


@pytest.mark.parametrize("size", [1, 4, 5, 1000, 10**15])
def test_permutation_matches_reference_feistel_network(size):
    indices = range(min(size, 1000))
    assert list(FeistelPermutation(size, 3).forward(indices)) == [
        reference_shuffle_position(n, size, 3) for n in indices
    ]


def test_manifest_treats_null_text_as_empty(spark, tmp_path):
    create_df(spark, TEXT_SCHEMA, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [
        (row.size, row.text_crc32)
        for row in jobs.shard_manifest(spark, str(tmp_path)).collect()
    ] == [(1, 0)] * 2


def test_permutation_decorrelates_adjacent_indices_and_rejects_out_of_range_input():
    first, second = (
        FeistelPermutation(10**15, seed).forward(range(5000)) for seed in (0, 1)
    )
    assert (
        abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05
        and not (first == second).any()
    )
    assert np.bincount(first % 8).min() > 550
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward([5])


def test_job_assigns_shard_and_slot_from_permuted_position(
    spark, data_dir, as_if_large
):
    docs = sorted(read_raw_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    positions = FeistelPermutation(len(docs)).forward(range(len(docs)))
    assert sorted(map(tuple, jobs.shard_manifest(spark, data_dir).collect())) == [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for (doc_id, text), position in zip(encoded, positions)
    ]


def test_edge_case_rows_get_same_contiguous_slots_regardless_of_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(20)] + [
        (3, "text 3"),
        (3, ""),
        (None, None),
        (None, "x" * 2_000_000),
    ]

    def collect_assignments(input_rows, num_partitions):
        docs = with_conflicting_columns(
            create_df(spark, TEXT_SCHEMA, input_rows, num_partitions), "Shard", "slot"
        )
        result = records(
            assign_shards(
                docs.withColumn("tags", F.create_map(F.lit("a"), "doc_id")), 5
            )
        )
        assert extra_columns_preserved(result)
        return {
            (row["shard"], row["slot"]): (row["doc_id"], row["text"]) for row in result
        }

    assignments = collect_assignments(rows, 4)
    assert set(assignments) == {
        (position % 5, position // 5) for position in range(len(rows))
    }
    assert Counter(assignments.values()) == Counter(
        rows
    ) and assignments == collect_assignments(rows[::-1], 1)


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), f"{tmp_path}/shards"
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, TEXT_SCHEMA, []), 8).collect() == []
