"""Deterministically shuffle rows into evenly sized shards.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. The permutation is
invertible, so a data loader can compute which row occupies a slot without an index.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.rows import with_row_number, packed, unpack_row
from vitrine.parallel import pickle_module_by_value
from vitrine.storage import ScratchSpace

pickle_module_by_value(__name__)

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 .. size - 1.

    The network permutes a domain of even bit width, at most four times `size`. Out-of-range results are
    permuted again until they are in range ("cycle walking", Black and Rogaway 2002).
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: ArrayLike) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def inverse(self, positions: ArrayLike) -> np.ndarray:
        """Return the row number at each position. Slot `t` of shard `s` is position `t * num_shards + s`."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, numbers: ArrayLike, keys: np.ndarray) -> np.ndarray:
        values = np.array(numbers, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie between 0 and {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (_splitmix64(right ^ key) & mask)
            # Swap the halves back so that the same network with reversed keys computes the inverse.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def assign_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, both consecutive and 0-based.

    Shard sizes differ by at most one row. Assignments depend on the rows and seed, not on partitioning.
    Each row gets a unique position: duplicate ids, such as those in an upsampled mix, are ordered by row hash,
    and null ids sort first. There are no constraints on other columns, and empty input produces empty output.
    Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = packed(docs, id=col(id_column)).withColumn(
        "content", F.xxhash64(F.col("row").cast("string"))
    )
    numbered, row_count = with_row_number(
        keyed,
        ["id", "content"],
        "number",
        ScratchSpace(docs.sparkSession, "row-numbers"),
    )
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return unpack_row(
        numbered.withColumn("position", permute("number")),
        shard=F.expr(f"int(position % {num_shards})"),
        slot=F.expr(f"position DIV {num_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to a new path. Within each shard, file name order matches slot order.

    Each task writes a range of slots, so parallelism is not limited by the number of shards.
    """
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
