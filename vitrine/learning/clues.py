"""Impute a missing value from a record's most reliable feature.

A feature value (the `clue` column) is the value of one input feature (`kind`), such as a parish or a
collector. Training gives each value an estimate and a risk: the dispersion of its targets, shrunk towards
the feature's pooled risk, so a value seen once falls back to that prior. Each record takes the estimate
of its lowest-risk feature value seen in training, as in a decision list (Yarowsky, 1994).

Sums are exact, so estimates do not depend on partitioning or on rows outside the training set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrine.operators.skew import balanced_join
from vitrine.storage import ScratchSpace, materialize

# Weight of a feature's prior risk, as a pseudo-count of rows.
PRIOR_ROWS = 2
# Width in degrees of the grid cells used to group positions; wrong-hemisphere errors land in another cell.
CELL_DEGREES = 15

# Takes rows of `kind`, `clue` and `known` (the target). Returns one row per feature value with its
# `estimate`, the number of supporting `rows` and their total `loss`.
Estimator = Callable[[DataFrame], DataFrame]


def commonest_label(examples: DataFrame) -> DataFrame:
    """Return the most frequent label per feature value. The risk is the misclassification probability."""
    label_counts = examples.groupBy("kind", "clue", "known").count()
    return label_counts.groupBy("kind", "clue").agg(
        F.min_by("known", F.struct(-F.col("count"), "known")).alias("estimate"),
        F.sum("count").alias("rows"),
        (F.sum("count") - F.max("count")).alias("loss"),
    )


def estimate_mean(examples: DataFrame) -> DataFrame:
    """Return the mean of an integer target per feature value. The risk is the variance."""
    target = F.col("known").cast("double")
    total, row_count = F.sum(target), F.count("*")
    return examples.groupBy("kind", "clue").agg(
        (total / row_count).alias("estimate"),
        row_count.alias("rows"),
        (F.sum(target * target) - total * total / row_count).alias("loss"),
    )


def densest_position(examples: DataFrame) -> DataFrame:
    """Return the centroid of the positions in each feature value's densest grid cell, ignoring outliers.

    `known` is a struct of `latitude` and `longitude`. Averaging points on the unit sphere keeps the
    centroid correct near the poles and the antimeridian.
    """
    latitude, longitude = (
        F.radians(f"known.{axis}") for axis in ("latitude", "longitude")
    )
    unit_vector = {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
    grid_row, grid_column = (
        F.round(F.col(f"known.{axis}") / CELL_DEGREES)
        for axis in ("latitude", "longitude")
    )
    cells = examples.groupBy(
        "kind", "clue", grid_row, F.pmod(grid_column, F.lit(360 // CELL_DEGREES))
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.sum(value.cast("decimal(13, 12)")).cast("double").alias(axis)
            for axis, value in unit_vector.items()
        ),
    )
    densest_cells = cells.groupBy("kind", "clue").agg(
        F.max(F.struct("rows", *unit_vector)).alias("cell"), F.sum("rows").alias("all")
    )
    return densest_cells.select("kind", "clue", "all", "cell.*").selectExpr(
        "kind",
        "clue",
        "named_struct('latitude', degrees(atan2(z, hypot(x, y))), 'longitude', degrees(atan2(y, x))) AS estimate",
        "rows",
        # Sum of squared distances from the centroid, plus a penalty unless the cell holds a majority of the rows.
        "2 * abs(rows - sqrt(x * x + y * y + z * z)) + IF(2 * rows > all, 0, all - rows) * 1e-3 AS loss",
    )


def assign_split(target: Column, row_id: Column, test_every: int = 5) -> Column:
    """Assign rows with a null target to `predict`, and split the rest into `train` and a `test` holdout."""
    return (
        F.when(target.isNull(), "predict")
        .when(row_id % test_every == 0, "test")
        .otherwise("train")
    )


def estimate_from_features(
    df: DataFrame,
    id_column: str,
    target_column: str,
    features: Sequence[str | tuple[str, ...]],
    estimator: Estimator,
) -> DataFrame:
    """Fit on the `train` rows and estimate the target for every row.

    Each feature is a column or a tuple of columns, the first of which may be an array. Returns
    the row id, `row_role`, `known`, `estimate` and `risk`. A row with no feature value seen in training
    falls back to the global estimate over all training rows.
    """
    feature_columns = [
        (feature,) if isinstance(feature, str) else feature for feature in features
    ]
    hashes = F.concat(
        *(
            _hash_features(df, kind, *names)
            for kind, names in enumerate(feature_columns)
        )
    )
    split = assign_split(F.col(target_column), F.col(id_column)).alias("row_role")

    with ScratchSpace(df.sparkSession, "clues") as scratch:
        examples = scratch.save(
            df.select(
                id_column,
                split,
                F.col(target_column).alias("known"),
                hashes.alias("clues"),
            )
        )
        training = examples.filter("row_role = 'train'")
        # Append a constant feature shared by every row to compute the global estimate.
        with_global_feature = F.array_append(
            "clues", F.expr(f"struct({len(feature_columns)} AS kind, 0L AS clue)")
        )
        model = scratch.save(
            estimator(training.select("known", F.inline(with_global_feature)))
        )
        prior_risks, global_estimate = _compute_priors(model, len(feature_columns))
        risk = (F.col("loss") + PRIOR_ROWS * F.get(F.lit(prior_risks), "kind")) / (
            F.col("rows") - 1 + PRIOR_ROWS
        )
        candidates = model.select(
            "kind",
            "clue",
            F.struct(risk.alias("risk"), "kind", "estimate").alias("offer"),
        )

        row_features = examples.select(id_column, F.inline("clues"))
        best = (
            balanced_join(row_features, candidates, ["kind", "clue"])
            .groupBy(id_column)
            .agg(F.min("offer").alias("offer"))
        )
        estimates = examples.join(best, id_column, "left").select(
            id_column,
            "row_role",
            "known",
            F.coalesce("offer.estimate", global_estimate).alias("estimate"),
            F.coalesce(
                "offer.risk", F.when(global_estimate.isNotNull(), prior_risks[-1])
            ).alias("risk"),
        )
        return materialize(estimates, "estimates")


def _hash_features(
    df: DataFrame, kind: int, first_column: str, *other_columns: str
) -> Column:
    """Hash each value of the first column together with the other columns, skipping combinations with a null."""
    values = (
        F.col(first_column)
        if isinstance(df.schema[first_column].dataType, ArrayType)
        else F.array(first_column)
    )
    non_null = F.filter(
        F.coalesce(values, F.array()),
        lambda value: F.concat(value, *other_columns).isNotNull(),
    )
    hashes = F.transform(non_null, lambda value: F.xxhash64(value, *other_columns))
    return F.transform(
        hashes,
        lambda value_hash: F.struct(
            F.lit(kind).alias("kind"), value_hash.alias("clue")
        ),
    )


def _compute_priors(model: DataFrame, global_kind: int) -> tuple[list[float], Column]:
    """Return the pooled risk of each feature, and the global estimate as a constant column."""
    pooled_risk = F.try_divide(
        F.sum(F.col("loss").cast("decimal(28, 12)")).cast("double"),
        F.sum(F.col("rows") - 1),
    )
    global_agg = F.first(
        F.when(F.col("kind") == global_kind, F.to_json(F.struct("estimate")))
    )
    stats_by_kind = {
        kind: stats
        for kind, *stats in model.groupBy("kind").agg(pooled_risk, global_agg).collect()
    }
    global_risk, estimate_json = stats_by_kind.get(global_kind, (None, None))
    risks = [stats_by_kind.get(kind, [None])[0] for kind in range(global_kind + 1)]
    global_estimate = F.from_json(
        F.lit(estimate_json).cast("string"), model.select("estimate").schema
    )["estimate"]
    return [
        (global_risk or 0.0) if risk is None else risk for risk in risks
    ], global_estimate
