"""Column name and validation helpers shared by all operators.

Export headers contain spaces, dots and non-ASCII letters, so names are always quoted. The source
row order is stored in an internal column, `ROW_ORDER`, which cleaning steps ignore and sinks
never write.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

log = logging.getLogger(__name__)

ROW_ORDER = "_row_order"

ColumnNames = str | Iterable[str]


class MissingColumnError(KeyError, ValueError):
    """Raised when an operator references a column that is not in the DataFrame."""

    __str__ = ValueError.__str__


def as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(quoted(name))


def text_col(name: str) -> Column:
    return col(name).cast("string")


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != ROW_ORDER]


def text_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names."""
    return df.selectExpr(*map(quoted, names))


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Missing required columns {missing}; found {data_columns(df)}"
        )


def has_column_or_warn(df: DataFrame, name: str, action: str) -> bool:
    """Return whether the column for an optional step exists, logging a warning if it is missing."""
    if name not in df.columns:
        log.warning("Skipping %s: there is no column %r", action, name)
    return name in df.columns


def check_unique_column_names(spark: SparkSession, names: list[str]) -> None:
    """Raise ValueError on duplicate column names, respecting the session's case sensitivity."""
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Column names would repeat: {duplicates}")
    lowercase_counts = Counter(name.lower() for name in names)
    case_conflicts = [name for name in names if lowercase_counts[name.lower()] > 1]
    if case_conflicts and spark.conf.get("spark.sql.caseSensitive").lower() != "true":
        raise ValueError(
            f"Columns {case_conflicts} differ only by case; set spark.sql.caseSensitive=true"
        )


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """Add a predicate pushdown barrier so that downstream filters do not recompute these columns.

    The optimizer pushes a filter down by inlining the expression of each column it references,
    which re-evaluates expensive columns. A generator blocks this, even if it emits only one row.
    """
    other_columns = [quoted(name) for name in df.columns if name not in names]
    barrier_df = df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, names))})))"
    )
    return select_columns(barrier_df, df.columns)


def assign_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite columns in one projection, without letting `type` silently replace `Type`."""
    check_unique_column_names(
        df.sparkSession, list(dict.fromkeys([*df.columns, *expressions]))
    )
    return df.withColumns(dict(expressions)) if expressions else df
