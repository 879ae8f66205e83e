"""Convert texts to sets of hashed word shingles, and derive the samples and prefixes used by the Jaccard join.

Each set is a single binary value of packed 64-bit hashes, which Spark stores and shuffles as opaque bytes.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.frequencies import describe_shared_shingles
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Sample about this multiple of the number of shingles needed to prove that a set has no matches.
SHINGLE_OVERSAMPLING = Fraction(7, 5)

_TEXT_BYTES_PER_BATCH = 4 << 20


def with_sampled_shingles(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `fingerprint` and a sample of its `shingles`.

    A shingle is sampled if its hash is within a global cutoff. It is therefore sampled either in every text
    that contains it or in none, so counting sampled shingles gives their exact document frequency.
    """
    max_hash = min(int(SHINGLE_OVERSAMPLING * (1 - threshold) * 2**64), 2**64 - 1)

    def summarize_set(shingles: np.ndarray) -> tuple:
        fingerprint = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
        return len(shingles), fingerprint, shingles[shingles <= max_hash].tobytes()

    return _map_shingle_sets(
        texts,
        shingle_size,
        summarize_set,
        "size long, fingerprint binary, shingles binary",
    )


def count_unshared(sampled_df: DataFrame) -> DataFrame:
    """Count the sampled shingles unique to each `node` of a materialized table, as `unshared`."""

    def count_per_node(
        sets: pa.Table, rows: np.ndarray, *_: np.ndarray
    ) -> dict[str, np.ndarray]:
        sample_sizes = pc.binary_length(sets["shingles"]).to_numpy() // 8
        return {
            "node": sets["node"].to_numpy(),
            "unshared": sample_sizes - np.bincount(rows, minlength=len(sets)),
        }

    return describe_shared_shingles(
        sampled_df.select("piece", "node", "shingles"),
        count_per_node,
        "node long, unshared long",
    )


def with_shingle_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction, num_permutations: int
) -> DataFrame:
    """Replace `text` with its `shingles` and their `prefixes`, one per pseudo-random permutation.

    Prefix hashes are truncated to 32 bits, which may add false positives to verify but never causes false negatives.
    """
    multipliers = _odd_constants("orders", num_permutations)

    def build_prefixes(shingles: np.ndarray) -> tuple:
        length = _prefix_length(len(shingles), threshold)
        prefixes = [
            np.sort(shingles * multiplier)[:length].astype(np.int32)
            for multiplier in multipliers
        ]
        return len(shingles), shingles.tobytes(), prefixes

    return _map_shingle_sets(
        texts,
        shingle_size,
        build_prefixes,
        "size long, shingles binary, prefixes array<array<int>>",
    )


def rarest_first_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per shared `shingle` in each materialized set's prefix, ordering shingles by frequency, then hash.

    `rest` is the number of shingles from this position onward, and `unshared` is the number unique to the set.
    """

    def build_prefix_rows(
        batch: pa.Table, rows: np.ndarray, shingles: np.ndarray, frequencies: np.ndarray
    ) -> dict:
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        num_shared = np.bincount(rows, minlength=len(batch))
        # Unshared shingles sort first, so shared shingles only fill the remaining prefix slots.
        free_slots = _prefix_length(sizes, threshold) - (sizes - num_shared)
        rows, shingles, frequencies = (
            values[free_slots[rows] > 0] for values in (rows, shingles, frequencies)
        )
        positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
        in_prefix = positions < free_slots[rows]
        prefix_shingles, rows = (
            shingles[np.lexsort((shingles, frequencies, rows))][in_prefix],
            rows[in_prefix],
        )
        return {
            "shingle": prefix_shingles,
            "node": nodes[rows],
            "size": sizes[rows],
            "rest": num_shared[rows] - positions[in_prefix],
            "unshared": (sizes - num_shared)[rows],
        }

    schema = "shingle long, node long, size long, rest long, unshared long"
    return describe_shared_shingles(sets.drop("prefixes"), build_prefix_rows, schema)


def intersection_size(left: Column, right: Column) -> Column:
    """Count the shingles that two sets have in common."""

    def count_overlap(a: pa.Scalar, b: pa.Scalar) -> int:
        return len(
            np.intersect1d(
                *(np.frombuffer(blob.as_py(), np.uint64) for blob in (a, b)),
                assume_unique=True
            )
        )

    def count_batch_overlaps(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(map(count_overlap, left_sets, right_sets), pa.int64())

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice, in a filter and in a projection.
    return F.arrow_udf(count_batch_overlaps, "long").asNondeterministic()(left, right)


def _prefix_length(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the prefix filter length: the maximum number of shingles a matching set can be missing, plus one."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _odd_constants(seed: str, count: int) -> np.ndarray:
    return np.frombuffer(hashlib.shake_128(seed.encode()).digest(8 * count), "<u8") | 1


def _map_shingle_sets(
    texts: DataFrame,
    shingle_size: int,
    func: Callable[[np.ndarray], tuple],
    schema_ddl: str,
) -> DataFrame:
    """Replace `text` with the result of `func` on its shingle set, and add `piece`, the first `node` of the row's chunk."""
    added_schema = StructType.fromDDL(schema_ddl)
    fields = to_arrow_schema(added_schema)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            result = chunk.drop_columns("text")
            for field, values in zip(
                fields, zip(*map(func, _shingle_sets(chunk["text"], shingle_size)))
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result.append_column("piece", pa.repeat(chunk["node"][0], len(chunk)))

    return texts.mapInArrow(
        shingle_batches,
        StructType([*texts.drop("text").schema, *added_schema]).add("piece", "long"),
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
    _, starts, lengths = np.unique(
        ends // _TEXT_BYTES_PER_BATCH, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, lengths)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes, computed as weighted sums of word hashes."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        words.indices.to_numpy()
    ]
    weights = _odd_constants("words", shingle_size)
    for hashes in np.split(word_hashes, word_lists.offsets.to_numpy()[1:-1]):
        if len(hashes):
            hashes = np.sort(np.correlate(hashes, weights[: len(hashes)]))
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        yield hashes
