"""Build lazy DataFrames from a dataset spec."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, as_list, col, require_columns, text_col
from vitrine.functions.text import NULL_MARKERS
from vitrine.operators.cleaning import blank_null_words, null_markers
from vitrine.operators.counting import RowCounter
from vitrine.operators.lookups import Lookup, drop_orphans, lookup_chain
from vitrine.operators.ordering import with_order
from vitrine.operators.projection import empty_table, select_fields, text_schema
from vitrine.operators.skew import ensure_parallelism
from vitrine.plans.recipe import SpecError
from vitrine.plans.registry import Section
from vitrine.plans.sharing import (
    OperationChain,
    Cleaned,
    SharedSources,
    build_operation_chain,
)
from vitrine.plans.spec import CORE, MEDIA, DatasetSpec, Source
from vitrine.sinks.descriptors import CORE_KEY
from vitrine.sources.delimited import apply_types, open_delimited
from vitrine.sources.deliveries import (
    get_accepted_records,
    rejected_files,
    unpack_deliveries,
)
from vitrine.sources.tables import TableLoader

log = logging.getLogger(__name__)


class DatasetPlan:
    """Builds the occurrence and media tables of one dataset. Unused sources are never opened.

    `tables` loads the spec's table sources and may return streaming DataFrames. With `shared`, work common to
    several datasets is done once. If `counted` is set, each output's `counters` track every step that can
    change the row count; read them only after the output has been computed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: DatasetSpec,
        tables: TableLoader | None = None,
        shared: SharedSources | None = None,
        counted: bool = False,
    ):
        self.spark, self.spec = spark, spec
        self._tables = tables or spark.table
        self._shared = shared
        self._counted = counted
        self.opened: dict[str, Cleaned] = {}
        self.counters: dict[str, list[RowCounter]] = {}

    @cached_property
    def records(self) -> DataFrame:
        """The cleaned occurrences joined with their lookups, before output fields are selected."""
        return self.with_lookups(self.cleaned(CORE))

    def with_lookups(self, records: DataFrame) -> DataFrame:
        """Join the lookups onto cleaned occurrences, either the full table or a streaming micro-batch."""
        merges = self.spec.merges
        lookups = [
            Lookup(self.cleaned(merge.source), merge.left_on, merge.right_on, merge.how)
            for merge in merges
        ]
        joined = lookup_chain(
            records,
            lookups,
            lambda i, df: self._watched(CORE, f"join_{merges[i].source}", df),
        )
        require_columns(joined, CORE_KEY)
        return blank_null_words(joined)

    def occurrences(self, records: DataFrame | None = None) -> DataFrame:
        """Return the occurrence output. `records` may be a materialized copy of `self.records`."""
        return select_fields(
            self.records if records is None else records, self.fields(CORE)
        )

    def media(self, records: DataFrame | None = None) -> DataFrame:
        """Return the media output, restricted to media of published occurrences."""
        # A sort-merge join may skip rows if its input is already sorted by the key, leaving them uncounted.
        media = self.all_media.withColumn(
            CORE_KEY, F.concat(text_col(CORE_KEY), F.lit(""))
        )
        matched = drop_orphans(
            media, self.records if records is None else records, CORE_KEY
        )
        return blank_null_words(
            self._watched(
                MEDIA, "drop_orphans", select_fields(matched, self.fields(MEDIA))
            )
        )

    @cached_property
    def all_media(self) -> DataFrame:
        """The cleaned media source, or an empty DataFrame with the mapped columns if there is none."""
        source = self.spec.sources.get(MEDIA)
        if source and source.extract:
            try:
                media = self.cleaned(MEDIA)
            except FileNotFoundError as error:
                log.warning("Publishing %s without media. %s", self.spec.name, error)
            else:
                require_columns(media, CORE_KEY)
                return media
        mapped_cols = source.recipe.renames.values() if source else ()
        return empty_table(
            self.spark,
            text_schema(dict.fromkeys([*mapped_cols, CORE_KEY])).add(ROW_ORDER, "long"),
        )

    def fields(self, output: str) -> tuple[str, ...]:
        source = self.spec.sources.get(output)
        return source.recipe.fields if source else ()

    def stages(self, name: str) -> list[DataFrame]:
        """Return a source's DataFrame before the first recipe step and after each step."""
        source = self.spec.sources[name]
        return source.recipe.stages(self._extracted(name, source).rows)

    def cleaned(self, name: str) -> DataFrame:
        """Return a source's DataFrame with all recipe steps applied."""
        source = self.spec.sources[name]

        def get_or_build(chain: OperationChain) -> Cleaned:
            return (
                self._shared.get(chain, lambda: build(chain))
                if self._shared
                else build(chain)
            )

        def build(chain: OperationChain) -> Cleaned:
            operation = chain[-1]
            upstream = (
                get_or_build(chain[:-1])
                if operation.apply
                else self._extracted(name, source)
            )
            df = operation.apply(upstream.rows) if operation.apply else upstream.rows
            if not (self._counted and operation.label):
                return replace(upstream, rows=df)
            counter = RowCounter(operation.label, df, source.recipe.reads_all_rows)
            return replace(
                upstream, rows=counter.rows, counters=(*upstream.counters, counter)
            )

        if name not in self.opened:
            self.opened[name] = get_or_build(build_operation_chain(source))
            self.counters[name] = list(self.opened[name].counters)
        return self.opened[name].rows

    def _watched(self, output: str, label: str, df: DataFrame) -> DataFrame:
        if not self._counted:
            return df
        self.counters.setdefault(output, []).append(counter := RowCounter(label, df))
        return counter.rows

    def _extracted(self, name: str, source: Source) -> Cleaned:
        if "srcFilePath" in source.extract:
            return self._from_files(source.extract)
        if "deliveries" in source.extract:
            return self._from_deliveries(source)
        if "table" in source.extract:
            return Cleaned(self._from_table(source.extract))
        raise SpecError(f"The source {name} needs srcFilePath, deliveries or table")

    def _from_files(self, extract: Section) -> Cleaned:
        df, rows_per_file = open_delimited(
            self.spark,
            extract["srcFilePath"],
            extract.get("delimiter", ","),
            extract.get("encoding", "utf-8"),
            types=extract.get("dtype"),
            infer_types=extract.get("infer_types", False),
            skip=extract.get("skiprows"),
            limit=extract.get("nrows"),
            markers=extract.get("na_values", NULL_MARKERS),
        )
        return Cleaned(_order_and_repartition(df, extract), rows_per_file=rows_per_file)

    def _from_deliveries(self, source: Source) -> Cleaned:
        """Read the mapped columns from all accepted files."""
        headers = {header: header for header in source.recipe.renames}
        unpacked = unpack_deliveries(self._table(source.extract["deliveries"]), headers)
        return Cleaned(
            get_accepted_records(unpacked), rejected_files=rejected_files(unpacked)
        )

    def _from_table(self, extract: Section) -> DataFrame:
        df = self._table(extract["table"])
        for column, value in (extract.get("where") or {}).items():
            require_columns(df, column)
            df = df.filter(col(column) == value)
        normalized = null_markers(
            _order_and_repartition(df, extract), extract.get("na_values", NULL_MARKERS)
        )
        return apply_types(normalized, extract.get("dtype") or {})

    def _table(self, name: str) -> DataFrame:
        try:
            return self._tables(name)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise FileNotFoundError(f"Source not found: table {name}") from error
            raise


def _order_and_repartition(df: DataFrame, extract: Section) -> DataFrame:
    """Apply the configured row order, if any, and ensure enough partitions for cleaning."""
    if "order_by" in extract:
        df = with_order(df, *as_list(extract["order_by"]))
    return ensure_parallelism(df, ROW_ORDER) if ROW_ORDER in df.columns else df
