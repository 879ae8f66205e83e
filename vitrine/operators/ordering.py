"""Operators whose result depends on the order in which rows were exported.

The order is stored in the hidden `ROW_ORDER` column, so results never depend on physical layout
or partitioning. No operator here sorts an entire table, or all rows of a key, in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from vitrine.columns import (
    ROW_ORDER,
    ColumnNames,
    as_list,
    assign_columns,
    col,
    data_columns,
    select_columns,
    quoted,
    require_columns,
    text_col,
)
from vitrine.functions.text import SPACE_PATTERN
from vitrine.operators.skew import find_hot_keys, key_hash

# How the 64 bits of a row's position are split across the levels of a forward fill. Positions are
# unique, so a window spans at most 2^16 input rows or 2^24 block summaries, regardless of the data.
BLOCK_BITS = (16, 24, 24)

_BLOCK = "_block"


def with_order(df: DataFrame, *columns: str) -> DataFrame:
    """Set `ROW_ORDER` from the columns that define the export order."""
    require_columns(df, *columns)
    sort_keys = [col(name) for name in columns]
    return df.withColumn(
        ROW_ORDER, sort_keys[0] if len(sort_keys) == 1 else F.struct(*sort_keys)
    )


def refine_order(df: DataFrame, tiebreaker: Column) -> DataFrame:
    """Add a tiebreaker for rows derived from the same input row. Unordered DataFrames are returned unchanged."""
    if ROW_ORDER not in df.columns:
        return df
    return df.withColumn(
        ROW_ORDER, F.struct(col(ROW_ORDER).alias("row"), tiebreaker.alias("part"))
    )


def get_order_column(df: DataFrame) -> Column:
    if ROW_ORDER not in df.columns:
        raise ValueError(
            "This step depends on row order; declare it first with `with_order`"
        )
    return col(ROW_ORDER)


def source_position(df: DataFrame) -> Column:
    """Return the position of the source row that each row was derived from."""
    position = get_order_column(df)
    data_type = df.schema[ROW_ORDER].dataType
    while isinstance(data_type, StructType):
        position = position[data_type[0].name]
        data_type = data_type[0].dataType
    if not isinstance(data_type, IntegralType):
        raise ValueError(
            f"This step needs rows ordered by a number, not by {data_type.simpleString()}"
        )
    return position.cast("bigint")


def keep_first(
    df: DataFrame, key: ColumnNames, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row (in export order by default). Null keys form one group.

    Spark reduces each input partition to one row per key before the shuffle, so a hot key shuffles
    only one row per partition.
    """
    keys = as_list(key or ())
    if not keys:
        raise ValueError("Dropping repeated rows needs a key column")
    require_columns(df, *keys)
    window = Window.partitionBy(*map(col, keys)).orderBy(
        *(order_by or [get_order_column(df)])
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def forward_fill(
    df: DataFrame, column: str, output_column: str | None = None
) -> DataFrame:
    """Replace each null with the last preceding non-null value, with no limit on the gap size."""
    require_columns(df, column)
    return _fill_by_block(df, df, column, output_column or column).drop(_BLOCK)


def _fill_by_block(
    df: DataFrame, seed_df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Forward-fill within blocks of consecutive rows, seeding each block with the last non-null value before it.

    Seeds come from `seed_df`, which can be any DataFrame with the same column at the same row positions.
    """
    unsigned_position = F.coalesce(source_position(df), F.lit(0)).bitwiseXOR(-(1 << 63))
    block_id = F.shiftrightunsigned(unsigned_position, BLOCK_BITS[0])
    blocks_df = seed_df.groupBy(block_id.alias(_BLOCK)).agg(
        _last_value(col(column), get_order_column(df))
    )
    seeded_df = df.withColumn(_BLOCK, block_id).join(
        _carry_forward_by_block(blocks_df, BLOCK_BITS[1:]), _BLOCK, "left"
    )

    window = (
        Window.partitionBy(_BLOCK)
        .orderBy(ROW_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = F.coalesce(
        F.last(col(column), ignorenulls=True).over(window), "_carried"
    )
    return select_columns(
        assign_columns(seeded_df, {output_column: filled_value}),
        dict.fromkeys([*df.columns, output_column, _BLOCK]),
    )


def _last_value(value: Column, order: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), order)).alias("_last")


def _carry_forward_by_block(
    blocks_df: DataFrame, level_bits: Sequence[int]
) -> DataFrame:
    """Return the last non-null value before each block by recursively forward-filling the block summaries."""
    blocks_df = blocks_df.withColumn(
        "_parent", F.shiftrightunsigned(_BLOCK, level_bits[0])
    )
    window = (
        Window.partitionBy("_parent")
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = F.last("_last", ignorenulls=True).over(window)
    if len(level_bits) > 1:
        parents_df = blocks_df.groupBy("_parent").agg(
            _last_value(col("_last"), col(_BLOCK))
        )
        parent_seeds_df = _carry_forward_by_block(
            parents_df.toDF(_BLOCK, "_last"), level_bits[1:]
        )
        blocks_df = blocks_df.join(
            parent_seeds_df.toDF("_parent", "_inherited"), "_parent", "left"
        )
        previous_value = F.coalesce(previous_value, "_inherited")
    return blocks_df.select(_BLOCK, previous_value.alias("_carried"))


def merge_continuation_rows(
    df: DataFrame,
    key: str,
    separators: Mapping[str, str],
    count: str | None = None,
    open_key: object = None,
    key_group: str | None = None,
) -> DataFrame:
    """Merge rows into one record per key, treating rows with a null key as continuations of the previous record.

    Each column in `separators` is concatenated in row order with its separator. Every other column
    takes its first non-null value, and `count` names an output column for the number of merged rows.
    Leading rows with a null key use `open_key`, or are dropped if it is None. Records are ordered by key.

    Keyed rows are shuffled once, directly to the final aggregation. Only their keys and positions are used to fill
    the continuation rows, which are pre-aggregated within each block into one partial result per consecutive run.
    Hot keys are pre-aggregated too, so a record spanning a third of the table yields one partial result per block.

    `key_group` names an output column holding a whitespace-insensitive hash of the key. The result stays
    partitioned by it, so later aggregations whose grouping keys include that column need no shuffle.
    """
    require_columns(df, key)
    value_columns = [name for name in data_columns(df) if name != key]
    group_column = key_group or "_key_group"
    group_hash = F.xxhash64(F.regexp_replace(text_col(key), SPACE_PATTERN, ""))
    hashed_df = df.withColumn(group_column, group_hash)
    is_hot_key = key_hash(group_column).isin(
        *find_hot_keys(hashed_df.filter(col(key).isNotNull()), group_column)
    )
    is_regular_key = col(key).isNotNull() & ~is_hot_key

    markers_df = hashed_df.filter(is_regular_key).select(
        col(key), get_order_column(df), get_order_column(df).alias("_signpost")
    )
    filled_df = _fill_by_block(
        hashed_df.filter(~is_regular_key).unionByName(
            markers_df, allowMissingColumns=True
        ),
        df,
        key,
        key,
    )
    window = (
        Window.partitionBy(_BLOCK)
        .orderBy(ROW_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_exprs = {
        key: F.coalesce(col(key), F.lit(open_key)),
        "_run": F.last("_signpost", ignorenulls=True).over(window),
    }
    runs_df = filled_df.withColumns(run_exprs).filter(
        F.isnull("_signpost") & col(key).isNotNull()
    )
    runs_df = runs_df.withColumn(group_column, group_hash).withColumn(
        "_run", F.when(~is_hot_key, F.col("_run"))
    )

    columns = [group_column, key, *value_columns, ROW_ORDER, "_rows"]
    partials_df = select_columns(
        _merge_within_blocks(
            runs_df, [_BLOCK, "_run", group_column, key], value_columns, separators
        ),
        columns,
    )
    partials_df = partials_df.union(
        select_columns(
            hashed_df.filter(is_regular_key).withColumn("_rows", F.lit(1)), columns
        )
    )
    agg_exprs = [
        (
            _concat_partial_values(name, separators[name])
            if name in separators
            else _first_non_null(name)
        )
        for name in value_columns
    ]
    row_count = F.sum("_rows").alias(count or "_rows")
    merged_df = (
        partials_df.repartition(col(group_column))
        .groupBy(col(group_column), col(key))
        .agg(*agg_exprs, row_count)
    )
    return with_order(
        select_columns(
            merged_df, filter(None, [key, *value_columns, count, key_group])
        ),
        key,
    )


def _merge_within_blocks(
    df: DataFrame,
    group_keys: list[str],
    value_columns: list[str],
    separators: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate each run. Blocks are bounded, so `collect_list` is safe and faster than many ordered aggregates."""

    def merge_column(name: str) -> Column:
        values = f"array_compact(_gathered.{quoted(name)})"
        if name not in separators:
            return F.expr(f"get({values}, 0)")
        return F.when(
            F.expr(f"size({values}) > 0"),
            F.array_join(f"_gathered.{quoted(name)}", separators[name]),
        )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct(ROW_ORDER, *map(quoted, value_columns)))
    )
    grouped_df = df.groupBy(*map(col, group_keys)).agg(sorted_rows.alias("_gathered"))
    return grouped_df.withColumns(
        {name: merge_column(name) for name in [ROW_ORDER, *value_columns]}
        | {"_rows": F.size("_gathered")}
    )


def _first_non_null(name: str) -> Column:
    quoted_name = quoted(name)
    return F.expr(
        f"min_by({quoted_name}, IF({quoted_name} IS NULL, NULL, {ROW_ORDER})) AS {quoted_name}"
    )


def _concat_partial_values(name: str, separator: str) -> Column:
    sorted_values = F.sort_array(
        F.collect_list(F.struct(ROW_ORDER, col(name).alias("text")))
    )
    return F.array_join(sorted_values["text"], separator).alias(name)
