"""Data quality checks for duplicate keys, pattern violations and differences between record versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.columns import ColumnNames, as_list, col, require_columns
from vitrine.functions.text import is_non_empty


def audit_keys(df: DataFrame, key: str, by: ColumnNames = ()) -> DataFrame:
    """Return exact counts of rows, distinct keys and duplicates. Every null key counts as a duplicate."""
    require_columns(df, key)
    distinct_count = F.count_distinct(col(key))
    has_null_key = F.count("*") > F.count(col(key))
    return df.groupBy(*map(col, as_list(by))).agg(
        F.count("*").alias("total_rows"),
        distinct_count.alias("distinct_keys"),
        (distinct_count + has_null_key.cast("bigint")).alias("rows_after_dedup"),
        (F.count("*") - distinct_count).alias("duplicate_rows"),
    )


def _join_flagged_names(flags: Mapping[str, Column]) -> Column:
    return F.concat_ws(",", *(F.when(flag, name) for name, flag in flags.items()))


def compare_exports(
    old: DataFrame, new: DataFrame, key: str, fields: Sequence[str], stamp: str
) -> DataFrame:
    """List the keys that were added, removed or changed between two DataFrames with unique keys.

    `stamp` names a row identifier column, which is returned for both sides.
    """

    def pack_fields(df: DataFrame, name: str) -> DataFrame:
        require_columns(df, key, stamp, *fields)
        return df.select(col(key), F.struct(*map(col, [stamp, *fields])).alias(name))

    before, after = F.col("_old"), F.col("_new")
    changed_fields = _join_flagged_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in fields}
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    joined = pack_fields(old, "_old").join(pack_fields(new, "_new"), key, "full")
    return joined.filter((change_type != "changed") | (changed_fields != "")).select(
        col(key),
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_fields).alias("changed_fields"),
        before[stamp].alias(f"old_{stamp}"),
        after[stamp].alias(f"new_{stamp}"),
    )


def find_conflicting_duplicates(
    df: DataFrame, key: ColumnNames, fields: Sequence[str], stamp: str
) -> DataFrame:
    """For each duplicate key, count its distinct versions and list the fields with conflicting values."""
    keys = [col(name) for name in as_list(key)]
    versions = df.groupBy(*keys, *map(col, fields)).agg(
        F.count("*").alias("_rows"), F.min(col(stamp)).alias("_first")
    )

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    summary = versions.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.min("_first").alias(f"kept_{stamp}"),
        F.count("*").alias("n_versions"),
        _join_flagged_names({name: has_conflict(col(name)) for name in fields}).alias(
            "conflicting_fields"
        ),
    )
    return summary.filter("n_rows > 1")


def count_pattern_violations(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """For each column that exists, count blank values and values that do not fully match its pattern.

    `example` is the first malformed value in sort order. Empty input returns no rows.
    """

    def build_column_stats(name: str) -> Column:
        has_value = is_non_empty(col(name))
        malformed_value = F.when(
            has_value & ~col(name).rlike(rf"\A(?:{patterns[name]})\z"), col(name)
        )
        return F.struct(
            F.lit(name).alias("term"),
            F.count("*").alias("n_rows"),
            F.count_if(~has_value).alias("n_blank"),
            F.count(malformed_value).alias("n_malformed"),
            F.min(malformed_value).alias("example"),
        )

    column_stats = F.array(
        *(build_column_stats(name) for name in patterns if name in df.columns)
    )
    return (
        df.agg(column_stats.alias("lines"))
        .select(F.inline("lines"))
        .filter("n_rows > 0")
    )
