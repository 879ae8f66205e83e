import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_df
from vitrine.llm import frequencies
from vitrine.storage import ScratchSpace


@pytest.mark.parametrize("bucket_bytes", [8, frequencies.BUCKET_BYTES])
def test_frequencies_are_exact_with_few_buckets_or_more_buckets_than_shingles(
    spark, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(frequencies, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(3)
    hash_pool = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    shingle_sets = [rng.sample(hash_pool, rng.randint(0, 20)) for _ in range(30)] + [
        [],
        [],
        [],
        [7],
        [],
        [],
    ]
    rows = [
        (node // 3, node, np.array(shingles, np.int64).tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]

    def build_columns(batch, row_indices, shingles, counts):
        return {
            "node": batch["node"].to_numpy()[row_indices],
            "shingle": shingles,
            "frequency": counts,
        }

    with ScratchSpace(spark, "test") as scratch:
        shingles_df = scratch.save(
            create_df(spark, "piece long, node long, shingles binary", rows)
        )
        actual = frequencies.describe_shared_shingles(
            shingles_df, build_columns, "node long, shingle long, frequency long"
        ).collect()
    counts = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected = [
        (node, shingle, counts[shingle])
        for node, shingles in enumerate(shingle_sets)
        for shingle in shingles
    ]
    assert sorted(map(tuple, actual)) == sorted(row for row in expected if row[2] > 1)
