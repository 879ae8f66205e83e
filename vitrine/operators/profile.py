"""Column profiling with exact statistics or fast, single-pass sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import ColumnNames, as_list, col, quoted
from vitrine.functions.text import clean

# Sketches are merged in two stages so that no task receives one from every input partition.
SKETCH_FAN_IN = 256
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def _fan_in_bucket() -> Column:
    return (F.spark_partition_id() % SKETCH_FAN_IN).alias("_branch")


def completeness(df: DataFrame, group_by: str, columns: ColumnNames) -> DataFrame:
    """Count null, placeholder, populated and distinct values for each string column in each group."""
    unpivoted_df = df.unpivot(group_by, as_list(columns), "column_name", "cell")
    value_counts_df = unpivoted_df.groupBy(
        group_by, "column_name", clean("cell").alias("value")
    ).agg(
        F.count("*").alias("rows"),
        F.count("cell").alias("stored"),
        F.max(F.length("cell")).alias("length"),
    )
    filled_count = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0))
    return value_counts_df.groupBy(group_by, "column_name").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("stored")).alias("n_null"),
        (F.sum("stored") - filled_count).alias("n_placeholder"),
        filled_count.alias("n_filled"),
        F.count("value").alias("n_distinct"),
        F.max("length").alias("max_length"),
    )


def estimate_distinct(df: DataFrame, group_by: str, columns: ColumnNames) -> DataFrame:
    """Return exact `total_rows` and approximate distinct counts per group, plus a grand total with a null group."""
    names = as_list(columns)
    sketches_df = (
        df.select("*", _fan_in_bucket())
        .groupBy(group_by, "_branch")
        .agg(
            F.count("*").alias("total_rows"),
            *(F.hll_sketch_agg(name, DISTINCT_PRECISION).alias(name) for name in names),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in names),
    ]
    return (
        sketches_df.groupBy(group_by)
        .agg(*agg_exprs)
        .unionByName(sketches_df.agg(*agg_exprs), allowMissingColumns=True)
    )


def frequent_values(
    df: DataFrame, columns: ColumnNames, min_support: float
) -> DataFrame:
    """Find values with a relative frequency of at least `min_support` per string column, using Misra-Gries sketches.

    There are no false negatives, values below half of `min_support` are never reported, and the
    error in `approx_rows` is at most `min_support / 4` of the total row count.
    """
    names = as_list(columns)
    # A sketch that tracks k items has an error below 3 / k of the row count.
    max_items_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(2 / min_support) + 1
    sketches_df = (
        df.select("*", _fan_in_bucket())
        .groupBy("_branch")
        .agg(
            F.count("*").alias("_rows"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({quoted(name)}, {max_items_tracked})"
                ).alias(name)
                for name in names
            ),
        )
    )
    # Combining zero sketches raises an error. Grouping by a constant avoids this on empty input.
    top_k_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({quoted(name)}, {max_items_tracked}), {top_k})"
            ).alias(name)
            for name in names
        ),
    )
    items_df = top_k_df.unpivot("_rows", names, "column_name", "top").select(
        "*", F.inline("top")
    )
    frequent_df = items_df.filter(
        col("item").isNotNull() & (col("count") >= 0.75 * min_support * col("_rows"))
    )
    return frequent_df.selectExpr(
        "column_name", "item AS cell_value", "count AS approx_rows"
    )
