"""SparkSession helpers and default settings for collection exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.projection import empty_table

SETTINGS = {
    # Exports contain headers that differ only by case, such as `Type` and `type`.
    "spark.sql.caseSensitive": "true",
    # Keeps skewed shuffle blocks visible to adaptive execution beyond 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The JVM does not JIT-compile larger methods, which wide recipes generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site per expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "vitrine", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-supplied session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def side_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session on the same SparkContext, with a copy of the caller's config plus `settings`."""
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(name) != value:
            isolated_session.conf.set(name, value)
    # PySpark activates whichever session creates a DataFrame, and the caller's session must remain active.
    isolated_session.createDataFrame = spark.createDataFrame
    return isolated_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from an isolated session to `spark`, so later operations use the caller's settings."""
    return empty_table(spark, df.schema).union(df)
