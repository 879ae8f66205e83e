"""Align the tokens of two tokenizers for distillation and vocabulary transfer.

Both tokenizers encode the same bytes. Token boundaries shared by A and B split the tokens into groups, and
every A token is linked to every B token in its group. `align_tokens` finds the groups and links of each
document without a shuffle; `count_links` and `score_links` compute corpus-level link statistics.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.lockstep import count_id_pairs, merge_in_lockstep
from vitrine.llm.pre_tokens import (
    get_bytes_and_offsets,
    iter_text_chunks,
    sizes_to_offsets,
    with_leading_space,
)
from vitrine.llm.rows import kept, packed, unpack_row, create_scratch
from vitrine.llm.tokenization import Tokenizer
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "cuts": "array<struct<a: int, b: int, byte: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: long>>",
}

# Maximum number of id pairs whose counts are broadcast.
MAX_BROADCAST_PAIRS = 1_000_000

# Separator after an id: within a side, at the end of an A side, at the end of a group, at the end of a document.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    *,
    columns: Sequence[str] = tuple(COLUMNS),
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and add the requested `columns`:

    - `n_a`, `n_b`, `n_groups`: token and group counts; `a_ids`, `b_ids`: token ids.
    - `cuts`: the end offset of each group, in `a` tokens, `b` tokens and `byte`s.
    - `groups`: the grouped ids as a string, like `a1,a2|b1;a3|b2,b3`.
    - `links`: each linked (`a_id`, `b_id`) pair in ascending order, with its occurrence count in `times`.

    Special tokens are treated as plain text. A text that is null, empty, or does not round-trip exactly through
    both tokenizers yields zeros, empty arrays and an empty string. Very long texts are aligned in full, using
    several parallel lanes. Rows are independent, so duplicates get identical results, and empty input gives
    empty output. Added columns overwrite input columns of the same name; all others pass through.
    """
    ids = range(max(len(a.token_bytes), len(b.token_bytes)))
    id_strings = pa.array(
        (f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS),
        pa.large_string(),
    )
    # Broadcast this vocabulary-sized state so workers reuse it, and the tokenizers' caches, across tasks.
    names = list(columns)
    broadcast_state = docs.sparkSession.sparkContext.broadcast((a, b, id_strings))

    @F.arrow_udf(", ".join(f"{name} {COLUMNS[name]}" for name in names))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            aligned = _AlignedBatch(texts, *broadcast_state.value)
            yield pa.StructArray.from_arrays(
                [getattr(aligned, name)() for name in names], names
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each output column.
    packed_df = packed(
        docs, aligned=align.asNondeterministic()(F.try_validate_utf8(col(text_column)))
    )
    return unpack_row(packed_df, **{name: F.col("aligned")[name] for name in names})


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` containing each (`a_id`, `b_id`) pair in `links`, and flag the `best` pairs.

    A pair is best if it has the highest document count for its A id, including ties. Duplicate rows count
    as separate documents. Partial aggregation within partitions keeps frequent pairs from becoming hot keys.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    return counts.join(max_counts, "a_id").selectExpr(
        "a_id", "b_id", "documents", "documents = highest AS best"
    )


def score_links(
    aligned: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace `links` with their count (`n_links`), best-link count (`n_best`) and document count sum (`count_sum`).

    Counts come from `count_links` over this table; a row without links gets zeros. The input is materialized
    once, so drop unneeded columns first. The most frequent pairs, up to `broadcast_pairs`, use a broadcast
    join. Only links of the remaining pairs are shuffled, and those are too rare to cause skew.
    """
    spark = aligned.sparkSession
    with create_scratch(spark, "token-links") as scratch:
        packed_df = packed(
            aligned, links=F.col("links"), number=F.monotonically_increasing_id()
        )
        stored = scratch.save(
            packed_df.withColumn("row", F.col("row").withField("links", F.lit(0)))
        )
        counts = scratch.save(count_links(stored))
        join_keys = ["a_id", "b_id"]

        threshold, broadcast_all = _find_count_threshold(counts, broadcast_pairs)
        links = stored.select("number", F.inline("links"))
        frequent = F.broadcast(counts.filter(f"documents >= {threshold}"))
        joined = links.join(frequent, join_keys)
        if not broadcast_all:
            joined = joined.union(
                links.join(frequent, join_keys, "anti").join(
                    counts.filter(f"documents < {threshold}"), join_keys
                )
            )

        times = F.col("times")
        metrics = {
            "n_links": times,
            "n_best": F.when(F.col("best"), times),
            "count_sum": times * F.col("documents"),
        }
        scores = joined.groupBy("number").agg(
            *(F.sum(value).alias(name) for name, value in metrics.items())
        )
        scored = stored.drop("links").join(scores, "number", "left")
        result = unpack_row(
            scored, **{name: F.coalesce(name, F.lit(0)) for name in metrics}
        )
        return kept(spark, result.drop("links"), "link-scores")


def _find_count_threshold(counts: DataFrame, most: int) -> tuple[int, bool]:
    """Return a document count threshold met by at most `most` pairs, and whether all pairs meet it."""
    histogram = counts.groupBy(F.length(F.bin("documents"))).count().collect()
    total_pairs = 0
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        if (total_pairs := total_pairs + n_pairs) > most:
            return 1 << bit_length, False
    return 1, True


class _AlignedBatch:
    """Token alignment for a batch of texts, with one method per entry in `COLUMNS`."""

    def __init__(
        self,
        texts: pa.LargeStringArray,
        a: Tokenizer,
        b: Tokenizer,
        id_strings: pa.LargeStringArray,
    ):
        prefixed = with_leading_space(texts)
        self._numerals = id_strings
        a_ids, b_ids = (
            tokenizer.encode(texts if tokenizer.adds_space else prefixed)
            for tokenizer in (a, b)
        )
        round_trips = _decodes_to_text(a, a_ids, prefixed) & _decodes_to_text(
            b, b_ids, prefixed
        )
        self._a = _mask_lists(round_trips, a_ids)
        self._b = _mask_lists(round_trips, b_ids)

        self._a_ends, doc_offsets = (
            _token_end_offsets(a, self._a),
            self._a.offsets.to_numpy(),
        )
        self._groups = merge_in_lockstep(
            self._a_ends, _token_end_offsets(b, self._b), doc_offsets
        )
        self._first_groups = np.searchsorted(self._groups.a_from, doc_offsets)

    @cached_property
    def _document_of_group(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._a)), np.diff(self._first_groups))

    def n_a(self) -> pa.Array:
        return self._a.value_lengths().cast(pa.int64())

    def n_b(self) -> pa.Array:
        return self._b.value_lengths().cast(pa.int64())

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._first_groups))

    def a_ids(self) -> pa.Array:
        return self._a

    def b_ids(self) -> pa.Array:
        return self._b

    def cuts(self) -> pa.Array:
        a_start, b_start = (
            ids.offsets.to_numpy()[self._document_of_group]
            for ids in (self._a, self._b)
        )
        byte_offsets = np.append(0, self._a_ends)
        a_cut = self._groups.a_cut
        fields = [
            a_cut - a_start,
            self._groups.b_cut - b_start,
            byte_offsets[a_cut] - byte_offsets[a_start],
        ]
        cuts = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], ["a", "b", "byte"]
        )
        return _to_list_array(self._first_groups, cuts)

    def groups(self) -> pa.Array:
        """Serialize the groups with one lookup per id and trailing separator, interleaving the A and B sides."""
        _, b_from, a_cut, b_cut = self._groups
        a_ids = self._a.values.to_numpy()
        b_ids = self._b.values.to_numpy()
        indices = np.empty(len(a_ids) + len(b_ids), np.int32)
        indices[
            np.arange(len(a_ids)) + np.repeat(b_from, np.diff(a_cut, prepend=0))
        ] = a_ids * len(_SEPARATORS)
        indices[np.arange(len(b_ids)) + np.repeat(a_cut, b_cut - b_from)] = b_ids * len(
            _SEPARATORS
        )
        doc_offsets = self._a.offsets.to_numpy() + self._b.offsets.to_numpy()
        for sep_index, ends in enumerate(
            [a_cut + b_from, a_cut + b_cut, doc_offsets[doc_offsets > 0]], 1
        ):
            indices[ends - 1] += sep_index - indices[ends - 1] % len(_SEPARATORS)
        return _joined(self._numerals.take(indices), doc_offsets)

    def links(self) -> pa.Array:
        ids = self._a.values.to_numpy(), self._b.values.to_numpy()
        doc_index, a_id, b_id, counts = count_id_pairs(
            self._groups, *ids, self._document_of_group
        )
        fields = [a_id.astype(np.int32), b_id.astype(np.int32), counts]
        links = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "times"])
        return _to_list_array(
            np.searchsorted(doc_index, np.arange(len(self._a) + 1)), links
        )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _joined(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive boundaries without copying the data."""
    data, offsets = get_bytes_and_offsets(values)
    return pa.Array.from_buffers(
        values.type,
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (offsets[boundaries], data))],
    )


def _decodes_to_text(
    tokenizer: Tokenizer, ids: pa.LargeListArray, texts: pa.LargeStringArray
) -> np.ndarray:
    decoded = _joined(tokenizer.token_bytes.take(ids.values), ids.offsets.to_numpy())
    return pc.equal(decoded, texts.cast(decoded.type)).to_numpy(zero_copy_only=False)


def _mask_lists(keep: np.ndarray, ids: pa.LargeListArray) -> pa.ListArray:
    filtered = ids if keep.all() else ids.filter(keep)
    return _to_list_array(
        sizes_to_offsets(ids.value_lengths().to_numpy() * keep), filtered.values
    )


def _token_end_offsets(tokenizer: Tokenizer, ids: pa.ListArray) -> np.ndarray:
    return np.cumsum(tokenizer.token_sizes[ids.values.to_numpy()])
