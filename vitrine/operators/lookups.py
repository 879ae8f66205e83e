"""Joins between records and lookup tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from vitrine.columns import (
    ROW_ORDER,
    ColumnNames,
    as_list,
    col,
    data_columns,
    select_columns,
    require_columns,
)
from vitrine.operators.ordering import refine_order
from vitrine.operators.projection import rename_columns
from vitrine.operators.skew import (
    SAMPLE_SHARE,
    SAMPLED_ROWS,
    Sampler,
    balanced_join,
    key_sample,
)
from vitrine.storage import materialize

log = logging.getLogger(__name__)

JOIN_TYPES = ("left", "inner", "right", "outer")

_LOOKUP_ORDER = "_lookup_order"


class Lookup(NamedTuple):
    table: DataFrame
    left_on: ColumnNames
    right_on: ColumnNames
    how: str = "left"


def lookup_chain(
    records: DataFrame,
    lookups: Sequence[Lookup],
    after_each: Callable[[int, DataFrame], DataFrame] = lambda index, df: df,
) -> DataFrame:
    """Apply `lookup_join` to each lookup in order. A join key may come from an earlier lookup.

    If lookups are too large to broadcast, the join keys of the whole chain are sampled in one pass over the records.
    Hot keys in later joins are detected by joining only that sample to the key columns of earlier lookups,
    so the full records are joined just once. The `after_each` callback can observe the output of each join.
    """
    left_keys = {key for lookup in lookups for key in as_list(lookup.left_on)}
    keys = left_keys | {re.sub(r"_[xy]\Z", "", key) for key in left_keys}

    @cache
    def sample_join_input(index: int) -> DataFrame:
        if not index:
            sample_df = key_sample(
                records, [name for name in records.columns if name in keys]
            )
        else:
            table, left_on, right_on, how = lookups[index - 1]
            keys_df = select_columns(
                table,
                [name for name in table.columns if name in {*keys, *as_list(right_on)}],
            )
            sample_df = lookup_join(
                sample_join_input(index - 1), keys_df, left_on, right_on, how
            )
            # Unmatched lookup rows were not sampled, so they get a lower weight.
            sample_df = sample_df.fillna({SAMPLED_ROWS: SAMPLE_SHARE})
        return (
            sample_df
            if index == len(lookups) - 1
            else materialize(sample_df, "key-sample")
        )

    joined_df = records
    for index, lookup in enumerate(lookups):
        joined_df = after_each(
            index,
            lookup_join(joined_df, *lookup, sampler=partial(sample_join_input, index)),
        )
    return joined_df


def lookup_join(
    records: DataFrame,
    lookup: DataFrame,
    left_on: ColumnNames,
    right_on: ColumnNames,
    how: str = "left",
    sampler: Sampler | None = None,
) -> DataFrame:
    """Join records to a lookup with a null-safe equi-join. Duplicate lookup keys produce one row per match.

    A join key with the same name on both sides appears once. Other overlapping columns get the
    suffix `_x` on the records side and `_y` on the lookup side.

    Right and outer joins run as an inner or left join unioned with the unmatched lookup rows. Unlike
    Spark's native versions, this allows broadcasting a small lookup and splitting hot keys in the records.
    """
    left_keys = as_list(left_on)
    right_keys = as_list(right_on)
    if how not in JOIN_TYPES:
        raise ValueError(f"Unknown join type {how!r}; use one of {JOIN_TYPES}")
    if not left_keys or len(left_keys) != len(right_keys):
        raise ValueError(f"The join keys {left_keys} and {right_keys} do not pair up")
    require_columns(records, *left_keys)
    require_columns(lookup, *right_keys)

    join_keys = {f"_key_{i}": pair for i, pair in enumerate(zip(left_keys, right_keys))}
    shared_keys = {
        left: key for key, (left, right) in join_keys.items() if left == right
    }
    overlapping_columns = [
        name
        for name in data_columns(records)
        if name in lookup.columns and name not in shared_keys
    ]
    if overlapping_columns:
        log.warning(
            "Both sides of a join have %s; they get the suffixes _x and _y",
            overlapping_columns,
        )

    key_types = {
        key: _common_type(records.schema[left].dataType, lookup.schema[right].dataType)
        for key, (left, right) in join_keys.items()
    }
    left_key_exprs = {
        key: col(left).cast(key_types[key]) for key, (left, _) in join_keys.items()
    }
    left_df = rename_columns(
        records.withColumns(left_key_exprs),
        {name: f"{name}_x" for name in overlapping_columns},
    )
    right_df = lookup.withColumns(
        {key: col(right).cast(key_types[key]) for key, (_, right) in join_keys.items()}
    )
    right_df = right_df.withColumn(_LOOKUP_ORDER, _stable_order(lookup)).drop(
        ROW_ORDER, *shared_keys
    )
    right_df = rename_columns(
        right_df, {name: f"{name}_y" for name in overlapping_columns}
    )

    preserve_left = how in ("left", "outer")
    key_sampler = sampler and (lambda: sampler().withColumns(left_key_exprs))
    joined_df = balanced_join(
        left_df,
        right_df,
        join_keys,
        "left" if preserve_left else "inner",
        True,
        key_sampler,
    )
    if how in ("right", "outer"):
        unmatched_df = balanced_join(
            right_df,
            select_columns(left_df, join_keys).distinct(),
            join_keys,
            "anti",
            null_safe=True,
        )
        unmatched_df = unmatched_df.select(
            "*", *(col(key).alias(name) for name, key in shared_keys.items())
        )
        joined_df = joined_df.withColumns(
            {name: col(key) for name, key in shared_keys.items()}
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return refine_order(joined_df, col(_LOOKUP_ORDER)).drop(_LOOKUP_ORDER, *join_keys)


def _common_type(left_type: DataType, right_type: DataType) -> DataType | str:
    if left_type == right_type:
        return left_type
    for base_type, widest_type in ((IntegralType, "bigint"), (NumericType, "double")):
        if isinstance(left_type, base_type) and isinstance(right_type, base_type):
            return widest_type
    return "string"


def _stable_order(lookup: DataFrame) -> Column:
    """Return a deterministic sort key: the lookup's row order if present, otherwise a hash of the row."""
    return (
        col(ROW_ORDER)
        if ROW_ORDER in lookup.columns
        else F.xxhash64(*map(col, lookup.columns))
    )


def drop_orphans(
    children: DataFrame, parents: DataFrame, key: ColumnNames
) -> DataFrame:
    """Keep child rows, such as images, that have a matching parent. Duplicate parent keys do not duplicate rows."""
    keys = as_list(key)
    require_columns(children, *keys)
    require_columns(parents, *keys)
    return balanced_join(
        children, select_columns(parents, keys).distinct(), keys, "semi"
    )
