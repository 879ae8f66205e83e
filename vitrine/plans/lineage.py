"""Row-level lineage: trace every source row of a dataset through its recipe."""

from __future__ import annotations

from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, as_list, col
from vitrine.operators.ordering import forward_fill
from vitrine.operators.skew import balanced_join
from vitrine.plans import steps
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.recipe import Recipe
from vitrine.plans.spec import CORE
from vitrine.sinks.descriptors import CORE_KEY
from vitrine.storage import ScratchSpace, materialize

_FILTER_STEPS = (steps.select_matched_string, steps.drop_matched_string)


def trace_rows(plan: DatasetPlan, id_col: str) -> DataFrame:
    """Return the outcome of each row selected by the dataset's source filter and pattern filters.

    `id_col` is a source column that identifies a row. The result contains that column and:

    - `outcome`: `dropped` if a filter removes the row, its record or the surviving duplicate; `repeat`
      if deduplication keeps another row with its key; `folded` if it continues a record; otherwise `published`.
    - `kept`: the ID of the published row that represents it, along with that row's `occurrenceID`.
    - `output_rows`: the number of occurrences a published row produces (several if lookups fan out); otherwise 0.
    """
    with ScratchSpace(plan.spark, "lineage") as scratch:
        return materialize(_build_lineage(plan, id_col, scratch), "trace")


def _build_lineage(plan: DatasetPlan, id_col: str, scratch: ScratchSpace) -> DataFrame:
    """Build the lineage DataFrame.

    Row IDs and keys are materialized at each step that combines rows, so later joins do not recompute the recipe.
    """
    recipe = plan.spec.sources[CORE].recipe
    stages = plan.stages(CORE)
    functions = [step.definition.function for step in recipe.steps]
    selected = _apply_filter_steps(stages[0], recipe).select(
        *(col(id_col).alias(name) for name in ("row", "record", "kept"))
    )

    def join_on_survivor(left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join on `kept`. Until rows are remapped, each points to itself, so there are no hot keys."""
        if left is selected:
            return left.join(right.hint("merge"), "kept", "left")
        return balanced_join(
            scratch.save(left), right, "kept", "left", broadcast="none"
        )

    lineage = selected
    for step, function, input_df in zip(recipe.steps, functions, stages):
        if function is steps.pal_fix_synonyms:
            filled = forward_fill(
                input_df.select(col(id_col), "catalogNumber", ROW_ORDER),
                "catalogNumber",
            )
            mapping = _map_to_surviving_rows(
                filled.dropna(subset="catalogNumber"),
                ["catalogNumber"],
                id_col,
                scratch,
            )
            lineage = join_on_survivor(lineage, mapping).selectExpr(
                "row", "first AS record", "first AS kept"
            )
        elif function is steps.drop_duplicate_rows:
            mapping = _map_to_surviving_rows(
                input_df, as_list(step.params["key"]), id_col, scratch
            )
            lineage = join_on_survivor(lineage, mapping).selectExpr(
                "row", "record", "first AS kept"
            )

    survivor_id = col(id_col).cast(lineage.schema["row"].dataType).alias("kept")
    # The aggregation and the join share one shuffle.
    published = (
        plan.records.select(survivor_id, CORE_KEY)
        .repartition("kept")
        .groupBy("kept", CORE_KEY)
        .count()
    )
    outcome = F.expr(
        "CASE WHEN count IS NULL THEN 'dropped' WHEN kept <> record THEN 'repeat'"
        " WHEN record <> row THEN 'folded' ELSE 'published' END"
    )
    return join_on_survivor(lineage, published).select(
        F.col("row").alias(id_col),
        outcome.alias("outcome"),
        CORE_KEY,
        F.when(outcome != "dropped", F.col("kept")).alias("kept"),
        F.when(outcome == "published", F.col("count"))
        .otherwise(0)
        .alias("output_rows"),
    )


def _apply_filter_steps(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply the pattern filters that precede any step that combines rows, skipping `drop_empty_rows`."""
    filters = (*_FILTER_STEPS, steps.drop_empty_rows)
    prefix = [
        *takewhile(
            lambda step: step.definition.keeps_rows
            or step.definition.function in filters,
            recipe.steps,
        )
    ]
    while prefix and prefix[-1].definition.function not in _FILTER_STEPS:
        prefix.pop()
    steps_to_apply = (
        step for step in prefix if step.definition.function is not steps.drop_empty_rows
    )
    return reduce(lambda acc, step: step.apply(acc), steps_to_apply, df)


def _map_to_surviving_rows(
    df: DataFrame, keys: list[str], id_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Map the ID of each row entering a step (`kept`) to the ID of the first row with the same key (`first`)."""
    keyed = scratch.save(
        df.select(
            col(id_col).alias("kept"), F.struct(*map(col, keys)).alias("key"), ROW_ORDER
        )
    )
    survivors = keyed.groupBy("key").agg(F.min_by("kept", ROW_ORDER).alias("first"))
    return balanced_join(keyed, survivors, "key").select("kept", "first")
