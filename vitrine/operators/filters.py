"""Row filters. Filtering on a missing column warns and keeps every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import has_column_or_warn, text_col
from vitrine.functions.text import is_non_empty


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where the column is null or empty. Whitespace-only values are kept."""
    if not has_column_or_warn(df, column, "the filter on blank values"):
        return df
    return df.filter(is_non_empty(text_col(column)))


def filter_by_pattern(
    df: DataFrame, column: str, pattern: str, keep: bool = True
) -> DataFrame:
    """Keep or drop rows where the regex matches anywhere in the column value. Nulls never match."""
    if not has_column_or_warn(df, column, "the filter by pattern"):
        return df
    matches = F.coalesce(text_col(column).rlike(pattern), F.lit(False))
    return df.filter(matches if keep else ~matches)
