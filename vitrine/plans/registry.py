"""Registry of the steps that recipes can reference by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

StepFunction = Callable[..., DataFrame]
Section = Mapping[str, Any]


@dataclass(frozen=True)
class StepDefinition:
    function: StepFunction
    keeps_rows: bool
    params_from: Callable[[Section], dict[str, Any]]
    reads_all_rows: bool
    unaffected_by: Callable[[Section, Section], bool]


STEPS: dict[str, StepDefinition] = {}


def register_step(
    name: str | None = None,
    *,
    keeps_rows: bool = False,
    params_from: Callable[[Section], dict[str, Any]] = lambda section: {},
    reads_all_rows: bool = False,
    unaffected_by: Callable[[Section, Section], bool] = lambda params, constants: False,
) -> Callable[[StepFunction], StepFunction]:
    """Register a function `(df, **params) -> df` as a recipe step, by default under the function's name.

    Args:
        keeps_rows: whether the step guarantees one output row per input row, which avoids a counting pass.
        params_from: derives default parameters from the rest of the source's spec.
        reads_all_rows: whether the step always consumes its entire input, unlike `limit` or `first`, so that
            row counts can be collected during the publishing run itself.
        unaffected_by: predicate on the step's parameters and a recipe's constants that is true if setting the
            constants after the step gives the same result. Datasets with different constants can share such steps.
    """

    def register(function: StepFunction) -> StepFunction:
        key = name or function.__name__
        if key in STEPS and STEPS[key].function.__module__ != function.__module__:
            raise ValueError(
                f"The step {key!r} is already defined in {STEPS[key].function.__module__}"
            )
        STEPS[key] = StepDefinition(
            function, keeps_rows, params_from, reads_all_rows, unaffected_by
        )
        return function

    return register
