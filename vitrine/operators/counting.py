"""Exact per-step row counts, collected during query execution and safe against task recomputation.

The counts are observed metrics, so they need no extra scan. Spark sums the metrics of every successful task,
and a task whose shuffle output was lost with its executor succeeds twice. Each task therefore also reports its
partition ID. If a partition is reported twice, or the metric is lost, only that step is recounted with a scan.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Metrics arrive on Spark's listener bus, which drops events when it is overloaded.
_TIMEOUT_SECONDS = 60

_FIRST_ROW_PARTITION_ID = "IF(monotonically_increasing_id() % shiftleft(1L, 33) = 0, spark_partition_id(), NULL)"


@dataclass(frozen=True)
class StepCount:
    name: str
    rows_in: int
    rows_out: int


class RowCounter:
    """Count a step's output rows. Build downstream steps on `rows`, run an action, then read `total`.

    Observed counts are accurate only if every row is read. If a downstream step such as a limit may stop
    early, set `observed=False` to count with a separate scan.
    """

    def __init__(self, name: str, rows: DataFrame, observed: bool = True):
        self.name = name
        self.rows = rows
        self._unobserved = rows
        self._observation = None
        if observed:
            self._observation = Observation()
            rerun_count = F.count("_partition") - F.size(F.collect_set("_partition"))
            tagged_df = rows.withColumn("_partition", F.expr(_FIRST_ROW_PARTITION_ID))
            observed_df = tagged_df.observe(
                self._observation,
                F.count("*").alias("rows"),
                rerun_count.alias("repeats"),
            )
            self.rows = observed_df.drop("_partition")

    @cached_property
    def total(self) -> int:
        return self.observed() or self._unobserved.count()

    def observed(self) -> int | None:
        """Return the observed row count, or None if it is missing or unreliable."""
        metrics = self._metrics()
        if metrics.get("repeats"):
            log.warning(
                "%d tasks of the step %s ran twice; counting its rows again",
                metrics["repeats"],
                self.name,
            )
            return None
        # A join with one empty side skips reading the other, so a count of zero is unreliable.
        return metrics.get("rows") or None

    def _metrics(self) -> dict[str, int]:
        """Return the observed metrics, or an empty dict if the step was optimized away or the wait times out."""
        if not self._observation:
            return {}
        # Poll the JVM object because `Observation.get` has no timeout and cannot return an empty result.
        java_observation = self._observation._jo
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while not java_observation.future().isCompleted():
            if time.monotonic() > deadline:
                return {}
            time.sleep(0.01)
        return self._observation.get if java_observation.getRow().size() else {}


def step_counts(totals: Iterable[tuple[str, int]]) -> list[StepCount]:
    """Build step counts, taking `rows_in` from the previous step. For the first step, a read, it equals `rows_out`."""
    counts = []
    for name, total in totals:
        counts.append(StepCount(name, counts[-1].rows_out if counts else total, total))
    return counts
