"""Caching of the cleaning operations shared by multiple sources.

A source is a chain of operations: read, renames, constants and steps. Datasets that share an export usually
differ in constants such as the collection code, so constants are deferred until after all leading steps that
they cannot affect. The longest prefix that a chain shares with any other is computed once and materialized.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import takewhile
from threading import Lock

from pyspark.sql import DataFrame

from vitrine.operators.counting import RowCounter
from vitrine.operators.projection import rename_columns, set_constants
from vitrine.plans.recipe import Step
from vitrine.plans.spec import DatasetSpec, Source
from vitrine.storage import ScratchSpace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceOperation:
    """Operations with the same `identity` are equivalent. Those that can change the row count have a `label`."""

    identity: str
    apply: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    label: str | None = None


OperationChain = tuple[SourceOperation, ...]


@dataclass(frozen=True)
class Cleaned:
    """The output of an operation chain, with the source's row counts and rejected files."""

    rows: DataFrame
    counters: tuple[RowCounter, ...] = ()
    rows_per_file: dict[str, int] = field(default_factory=dict)
    rejected_files: DataFrame | None = None


def build_operation_chain(source: Source) -> OperationChain:
    """Build a source's operation chain. The first operation represents the read and has no `apply` function."""
    recipe = source.recipe

    def to_operation(step: Step) -> SourceOperation:
        label = None if step.definition.keeps_rows else step.label
        return SourceOperation(
            _make_cache_key(id(step.definition), sorted(step.params.items())),
            step.apply,
            label,
        )

    # Only mapped columns are read from delivered files, so their headers are part of the cache key.
    headers = [*recipe.renames] if "deliveries" in source.extract else []
    leading_steps = [
        *takewhile(
            lambda step: step.definition.unaffected_by(step.params, recipe.constants),
            recipe.steps,
        )
    ]
    constants_op = SourceOperation(
        _make_cache_key("constants", recipe.constants),
        partial(set_constants, constants=recipe.constants),
    )
    return (
        SourceOperation(
            _make_cache_key(sorted(source.extract.items()), headers), label="read"
        ),
        SourceOperation(
            _make_cache_key("renames", recipe.renames),
            partial(rename_columns, mapping=recipe.renames),
        ),
        *map(to_operation, leading_steps),
        *([constants_op] if recipe.constants else []),
        *map(to_operation, recipe.steps[len(leading_steps) :]),
    )


def _make_cache_key(*parts: object) -> str:
    return json.dumps(parts, default=lambda value: f"{value!r} at {id(value)}")


class SharedSources:
    """Cache of the operation chain prefixes shared between sources. Each is computed once, on first use."""

    def __init__(self, specs: Iterable[DatasetSpec], scratch: ScratchSpace):
        sources = [
            (build_operation_chain(source), source)
            for spec in specs
            for source in spec.used_sources()
        ]
        prefix_counts = Counter(
            chain[:length] for chain, _ in sources for length in range(len(chain) + 1)
        )
        self._scratch = scratch
        self._locks = {}
        self._stored = {}
        for chain, source in sources:
            length = sum(
                prefix_counts[chain[: index + 1]] > 1 for index in range(len(chain))
            )
            # Don't materialize an untransformed table: the copy would be no faster to read.
            if length > ("table" in source.extract):
                self._locks[chain[:length]] = Lock()

    def get(self, chain: OperationChain, compute: Callable[[], Cleaned]) -> Cleaned:
        """Return the result of `compute`, materializing and caching it if the chain is shared."""
        if chain not in self._locks:
            return compute()
        with self._locks[chain]:
            if chain not in self._stored:
                cleaned = compute()
                self._stored[chain] = replace(
                    cleaned, rows=self._scratch.save(cleaned.rows)
                )
                log.info(
                    "Cleaned %s once for all the datasets that share it",
                    chain[0].identity,
                )
            return self._stored[chain]
