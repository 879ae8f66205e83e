"""Compute the document frequency of each set's shingles without exploding to one row per shingle.

Sets are packed arrays of 64-bit hashes, stored in bounded-size chunks identified by `piece`. Each chunk
pre-aggregates its shingle counts and shuffles them to hash buckets. Each bucket sums the counts and returns
the totals of the shared shingles. A shingle is thus shuffled once per chunk, however many documents contain it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.operators.skew import estimate_input_bytes
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Target bytes of hashes per bucket, which determines the number of buckets.
BUCKET_BYTES = 4 << 20

_MESSAGE_SCHEMA = "piece long, bucket long, shingles binary, counts binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "piece": pa.int64(),
        "bucket": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)

# Receives a chunk's sets and, for each shared shingle in them, the set's row index, the shingle and its frequency.
DescribeFn = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


def describe_shared_shingles(
    sets: DataFrame, describe_fn: DescribeFn, columns: str
) -> DataFrame:
    """Apply `describe_fn` to each `piece` of a materialized table whose `shingles` column holds the packed sets."""
    buckets = max(
        estimate_input_bytes(sets) // BUCKET_BYTES,
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    output_schema = to_arrow_schema(StructType.fromDDL(columns))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_ids = batch["piece"].to_numpy()
            for run in _run_slices(piece_ids):
                shingles, counts = np.unique(
                    _unpacked(batch["shingles"][run])[0], return_counts=True
                )
                yield _build_messages(piece_ids[run.start], shingles, counts, buckets)

    def describe_piece(piece: pa.Table, shared_counts: pa.Table) -> pa.Table:
        (shingles, row_idx), (shared_shingles, _) = _unpacked(
            piece["shingles"]
        ), _unpacked(shared_counts["shingles"])
        positions = (
            pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
        )
        is_shared = positions >= 0
        frequencies = _unpacked(shared_counts["counts"])[0][positions[is_shared]]
        return pa.table(
            describe_fn(piece, row_idx[is_shared], shingles[is_shared], frequencies),
            output_schema,
        )

    partial_counts = sets.select("piece", "shingles").mapInArrow(
        count_shingles, _MESSAGE_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, _MESSAGE_SCHEMA
    )
    return (
        sets.groupBy("piece")
        .cogroup(totals.groupBy("piece"))
        .applyInArrow(describe_piece, columns)
    )


def _unpacked(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat int64 array and the row index of each value."""
    row_idx = np.repeat(
        np.arange(len(packed), dtype=np.int32), pc.binary_length(packed).to_numpy() // 8
    )
    return (
        np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.int64),
        row_idx,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = _run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def _build_messages(
    piece: int, shingles: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = _run_starts(bucket_ids[order])
    key_columns = [
        pa.array(np.full(len(starts), piece)),
        pa.array(bucket_ids[order[starts]].astype(np.int64)),
    ]
    payload_columns = [
        _pack_binary(values[order], starts) for values in (shingles, counts)
    ]
    return pa.record_batch(key_columns + payload_columns, schema=_MESSAGE_ARROW_SCHEMA)


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack values into binary cells split at `starts`. Uses offsets, as cells hold only a value or two with many buckets."""
    offsets = pa.py_buffer(8 * np.append(starts, len(values)))
    cells = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(values)]
    )
    return cells.cast(pa.binary())


def _sum_shared_counts(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per message, the totals of its shingles that occur in multiple sets."""
    (shingles, row_idx), (counts, _) = _unpacked(parcels["shingles"]), _unpacked(
        parcels["counts"]
    )
    # Each message is already sorted, which a stable sort takes advantage of.
    order = np.argsort(shingles, kind="stable")
    starts, totals = _run_starts(shingles[order]), np.empty_like(counts)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts), np.diff(starts, append=len(order))
    )
    shingles, row_idx, totals = (
        values[totals > 1] for values in (shingles, row_idx, totals)
    )
    starts = _run_starts(row_idx)
    key_columns = parcels.select(["piece", "bucket"]).take(row_idx[starts]).columns
    return pa.table(
        [*key_columns, _pack_binary(shingles, starts), _pack_binary(totals, starts)],
        schema=_MESSAGE_ARROW_SCHEMA,
    )
