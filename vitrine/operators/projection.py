"""Column selection, renaming and schema alignment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.columns import (
    ROW_ORDER,
    ColumnNames,
    as_list,
    assign_columns,
    check_unique_column_names,
    select_columns,
)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously so that names can be swapped. Missing columns are ignored."""
    names = [mapping.get(name, name) for name in df.columns]
    check_unique_column_names(df.sparkSession, names)
    return df if names == df.columns else df.toDF(*names)


def set_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add literal columns, overwriting existing columns with the same name."""
    null_string = F.lit(None).cast("string")
    return assign_columns(
        df,
        {
            name: null_string if value is None else F.lit(value)
            for name, value in constants.items()
        },
    )


def drop_columns(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Drop columns by exact name. Missing columns are ignored."""
    columns_to_drop = as_list(columns)
    return select_columns(
        df, [name for name in df.columns if name not in columns_to_drop]
    )


def select_fields(df: DataFrame, fields: Iterable[str] | None) -> DataFrame:
    """Select the listed columns in order, ignoring missing ones. An empty list keeps all columns."""
    if not fields:
        return df
    return select_columns(
        df, [name for name in dict.fromkeys([*fields, ROW_ORDER]) if name in df.columns]
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables as in `union_tables`, prepending a column with each row's source table name."""
    return union_tables(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().limit(0).to(schema.toNullable())
