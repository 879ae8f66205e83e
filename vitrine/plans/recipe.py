"""A recipe cleans one DataFrame by renaming columns, setting constants, then applying named steps in order.

Applying a recipe only extends the lazy query plan; Spark fuses the steps and prunes unused columns.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.operators.counting import RowCounter, step_counts
from vitrine.operators.projection import rename_columns, select_fields, set_constants
from vitrine.plans.registry import STEPS, Section, StepDefinition

log = logging.getLogger(__name__)


class SpecError(ValueError):
    """Raised when a recipe or dataset spec is invalid."""


@dataclass(frozen=True)
class Step:
    label: str
    definition: StepDefinition
    params: Mapping[str, Any]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.transform(self.definition.function, **self.params)


def _write_noop(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class Recipe:
    renames: Mapping[str, str]
    constants: Mapping[str, Any]
    steps: tuple[Step, ...]
    fields: tuple[str, ...]

    @classmethod
    def parse(cls, section: Section, skip_unknown_steps: bool = False) -> Recipe:
        """Parse `mapping`, `defaults`, `transformations` and `load.dwc_fields`, validating every step."""
        steps = []
        for entry in section.get("transformations") or ():
            name = entry.get("function")
            if name in STEPS:
                params = STEPS[name].params_from(section) | dict(
                    entry.get("params") or {}
                )
                _validate_params(name, params)
                steps.append(Step(entry.get("label", name), STEPS[name], params))
            elif skip_unknown_steps:
                log.warning("Skipping the unknown step %r", name)
            else:
                raise SpecError(f"Unknown step {name!r}")
        return cls(
            renames=dict(section.get("mapping") or {}),
            constants=dict(section.get("defaults") or {}),
            steps=tuple(steps),
            fields=tuple((section.get("load") or {}).get("dwc_fields") or ()),
        )

    def stages(self, df: DataFrame) -> list[DataFrame]:
        """Return the DataFrame before the first step and after each step."""
        return list(
            accumulate(
                self.steps,
                lambda acc, step: step.apply(acc),
                initial=self._prepared(df),
            )
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame after the last step, with all its columns."""
        return self.stages(df)[-1]

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean the DataFrame and select the output fields."""
        return select_fields(self.clean(df), self.fields)

    @property
    def reads_all_rows(self) -> bool:
        return all(step.definition.reads_all_rows for step in self.steps)

    def row_counts(
        self, df: DataFrame, write_fn: Callable[[DataFrame], object] = _write_noop
    ) -> DataFrame:
        """Run the recipe and return input, output and dropped row counts for the read and each step.

        `write_fn` must write the entire cleaned DataFrame, because the counts are collected during that write.
        """
        counters = [RowCounter("read", self._prepared(df), self.reads_all_rows)]
        current_df = counters[0].rows
        for step in self.steps:
            current_df = step.apply(current_df)
            if step.definition.keeps_rows:
                counters.append(counters[-1])
            else:
                counters.append(RowCounter(step.label, current_df, self.reads_all_rows))
                current_df = counters[-1].rows
        write_fn(select_fields(current_df, self.fields))

        labels = ["read", *(step.label for step in self.steps)]
        counts = step_counts(zip(labels, (counter.total for counter in counters)))
        counts_table = pa.Table.from_pylist(
            [asdict(count) | {"number": n} for n, count in enumerate(counts, 1)]
        )
        return df.sparkSession.createDataFrame(counts_table).selectExpr(
            "int(number) AS step_no",
            "name AS step_name",
            "rows_in",
            "rows_out",
            "rows_in - rows_out AS rows_dropped",
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return set_constants(rename_columns(df, self.renames), self.constants)


def _validate_params(name: str, params: Mapping[str, Any]) -> None:
    try:
        inspect.signature(STEPS[name].function).bind(None, **params)
    except TypeError as error:
        raise SpecError(f"Step {name!r}: {error}") from None


def step(function: str, **params: Any) -> dict[str, Any]:
    """Build a `transformations` entry for a spec written in Python."""
    return {"function": function, "params": params}
