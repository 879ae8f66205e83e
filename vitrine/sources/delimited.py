"""Strict reader for large delimited exports that share one dialect.

Fields are parsed by Spark's CSV reader. That reader replaces invalid bytes, consumes the rest of a file after an
unclosed quote and drops extra fields, so tasks validate every file first. All read paths give the same result:

- A file with one record per line is validated and read in splits.
- A file with quoted line breaks is not splittable, as record boundaries can only be found by reading from the start.
  Multiline and UTF-16 files are each streamed by one task, so very large exports should be delivered as many files.
- Files that the reader cannot open directly, such as `cp1252`, go from the validator to `from_csv` record by record.

For many small files that each declare their own dialect, see `vitrine.sources.deliveries`.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.columns import (
    ROW_ORDER,
    ColumnNames,
    as_list,
    assign_columns,
    check_unique_column_names,
    col,
    select_columns,
    quoted,
    text_columns,
)
from vitrine.functions.text import NULL_MARKERS
from vitrine.functions.values import (
    TYPE_PATTERNS,
    infer_narrowest_type,
    normalize_type_name,
    typed,
)
from vitrine.operators.cleaning import null_markers
from vitrine.operators.projection import union_tables, text_schema
from vitrine.operators.skew import get_conf_bytes, estimate_input_bytes
from vitrine.parallel import pickle_module_by_value
from vitrine.session import bind_to_session
from vitrine.sources.csv_checks import (
    CorruptFileError,
    Dialect,
    FileValidator,
    FileProfile,
    last_record_number,
)
from vitrine.sources.encodings import STANDARD_CHARSETS, charset
from vitrine.sources.line_checks import profile_splittable_files
from vitrine.sources.scans import (
    TASK_ROW_INDEX_EXPR,
    create_whole_file_session,
    list_files,
    map_files,
    plain_path,
    create_split_file_session,
)
from vitrine.storage import literal_path

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)

# A row's position is its file index, shifted left by this many bits, plus its record number.
RECORD_BITS = 36

# CSV options that escape quotes by doubling and treat backslashes and NUL characters as literals.
QUOTE_OPTIONS = dict.fromkeys(["escape", "charToEscapeQuoteEscaping"], '"')

_SPLIT_KEY_COLUMNS = ["_address", "_split"]


class DelimitedFiles(NamedTuple):
    """Rows read from validated files, with the row count of each file."""

    rows: DataFrame
    rows_per_file: dict[str, int]


def read_delimited(
    spark: SparkSession,
    paths: ColumnNames,
    delimiter: str = ",",
    encoding: str = "utf-8",
    **options,
) -> DataFrame:
    """Read delimited files into a DataFrame. See `open_delimited` for the options."""
    return open_delimited(spark, paths, delimiter, encoding, **options).rows


def open_delimited(
    spark: SparkSession,
    paths: ColumnNames,
    delimiter: str = ",",
    encoding: str = "utf-8",
    *,
    types: Mapping[str, str] | None = None,
    infer_types: bool = False,
    skip: int | Collection[int] | None = None,
    limit: int | None = None,
    markers: Collection[str] = NULL_MARKERS,
) -> DelimitedFiles:
    """Validate files, directories or globs, and union them by header name into one ordered DataFrame.

    Short records are padded with nulls, and a file without records logs a warning. Invalid bytes for the encoding,
    an unclosed quote or a record with more fields than its header immediately raise an error naming the file.

    Args:
        types: Declared column types. A value that cannot be cast fails the job.
        infer_types: Infer the narrowest type for undeclared columns, at the cost of an extra pass.
            Otherwise they are read as strings.
        skip: Number of title lines before each header, or the record numbers to exclude from
            each file. Record numbers start at 0 and do not count empty lines.
        limit: Maximum number of data records per file, after skipping. The rest is not read.
        markers: Whole-field values to read as null. Empty fields are always null.
    """
    if not paths:
        raise ValueError("No source path was given")
    files = [file for path in as_list(paths) for file in list_files(spark, path)]
    if not files:
        raise FileNotFoundError(f"No files in {paths}")

    title_lines, skipped_records = (
        (0, frozenset(skip))
        if isinstance(skip, Collection)
        else (skip or 0, frozenset())
    )
    file_set = _ValidatedFileSet(
        spark,
        list(dict.fromkeys(files)),
        Dialect(delimiter, encoding, title_lines, skipped_records, limit),
    )
    column_names = list(
        dict.fromkeys(
            name for profile in file_set.findings.values() for name in profile.names
        )
    )
    check_unique_column_names(spark, column_names)

    # One row per scan task, matching the splits that Spark plans.
    split_metadata = [
        {
            "_address": profile.address,
            "_split": split_offset,
            "_first": first_record,
            "_header": profile.header,
            "_file": file_index,
        }
        for file_index, profile in enumerate(map(file_set.findings.get, files))
        for split_offset, first_record in profile.splits or [(0, 0)]
    ]
    joined_df = file_set.records().join(
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(split_metadata))),
        _SPLIT_KEY_COLUMNS,
    )
    record_number = F.col("_first") + F.col("_record")
    filtered_df = joined_df.where(
        (record_number > F.col("_header")) & ~record_number.isin(*skipped_records)
    )
    ordered_df = select_columns(
        filtered_df.withColumn(
            ROW_ORDER, F.shiftleft("_file", RECORD_BITS) + record_number
        ),
        [*column_names, ROW_ORDER],
    )

    result_df = null_markers(
        _repartition_unsplit_scan(ordered_df, len(split_metadata)), ["", *markers]
    )
    result_df = apply_types(
        result_df, (_infer_types(result_df) if infer_types else {}) | dict(types or {})
    )
    return DelimitedFiles(
        result_df, {file: file_set.rows_of(file) for file in file_set.findings}
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, failing the job on an invalid value."""

    def cast_or_raise(name: str) -> Column:
        error_message = F.concat(
            F.lit(f"Column {name} is declared {types[name]} but holds: "), col(name)
        )
        value = F.coalesce(typed(col(name), types[name]), F.raise_error(error_message))
        return F.when(col(name).isNotNull(), value)

    columns_to_cast = [
        name
        for name in text_columns(df)
        if normalize_type_name(types.get(name, "string")) in TYPE_PATTERNS
    ]
    return assign_columns(df, {name: cast_or_raise(name) for name in columns_to_cast})


def _infer_types(df: DataFrame) -> dict[str, str]:
    column_names = text_columns(df)
    inferred_types = df.agg(
        *(infer_narrowest_type(col(name)) for name in column_names)
    ).first()
    return {
        name: type_name
        for name, type_name in zip(column_names, inferred_types)
        if type_name in TYPE_PATTERNS
    }


def build_record_filter(
    record_number: Column, skip: Collection[int], limit: int | None
) -> Column:
    """Return a predicate for the first `limit` data records not in `skip`. Record numbers start at 1."""
    return ~record_number.isin(*skip) & (
        record_number <= last_record_number(skip, limit, header=0)
    )


class _ValidatedFileSet:
    """Distinct files of one dialect, with their profiles in `findings` in list order. Raises for the first corrupt file."""

    def __init__(self, spark: SparkSession, files: list[str], dialect: Dialect):
        self._spark = spark
        self._files = files
        self._dialect = dialect
        # Spark's reader would scan to the end of a file regardless of the limit.
        self._readable = (
            charset(dialect.encoding) in STANDARD_CHARSETS and dialect.limit is None
        )
        splittable_profiles = (
            profile_splittable_files(self._in_splits, files, dialect)
            if self._readable
            else ()
        )
        results = {
            plain_path(profile.address): profile for profile in splittable_profiles
        }
        if remaining_files := [file for file in files if file not in results]:
            results |= self._check_from_the_start(remaining_files)
        self.findings = {
            file: results.get(file) or f"No header found in {file}" for file in files
        }
        if errors := [
            result for result in self.findings.values() if isinstance(result, str)
        ]:
            raise CorruptFileError(errors[0])

    @cached_property
    def _in_splits(self) -> SparkSession:
        return create_split_file_session(self._spark, self._files)

    @cached_property
    def _whole(self) -> SparkSession:
        return create_whole_file_session(self._spark)

    def _check_from_the_start(self, files: list[str]) -> dict[str, FileProfile | str]:
        """Validate each file in a single task and return a profile or error message for each one that has a header."""
        schema_ddl = "address string, names array<string>, header long, records long, line_end string, problem string"
        schema = StructType.fromDDL(schema_ddl)
        dialect = self._dialect
        arrow_schema = to_arrow_schema(schema)

        def profile_file(
            file_uri: str, chunks: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            validator = FileValidator(plain_path(file_uri), dialect)
            try:
                result = {
                    "records": sum(len(batch) for _, batch in validator.records(chunks))
                    + validator.header
                    + 1
                }
            except CorruptFileError as error:
                result = {"problem": str(error)}
            if validator.names or "problem" in result:
                metadata = {
                    "address": file_uri,
                    "names": validator.names,
                    "header": validator.header,
                    "line_end": validator.line_end,
                }
                yield pa.RecordBatch.from_pylist([metadata | result], arrow_schema)

        rows = map_files(self._whole, files, profile_file, schema).collect()
        return {
            plain_path(row.address): row.problem or FileProfile(*row[:-1])
            for row in rows
        }

    def rows_of(self, file: str) -> int:
        data_range = range(self.findings[file].header + 1, self.findings[file].records)
        if not (
            row_count := len(data_range)
            - sum(number in data_range for number in self._dialect.skipped)
        ):
            log.warning("No records in %s", file)
        return row_count

    def records(self) -> DataFrame:
        """Return all parsed records, including headers, with their split key and `_record` number within the split."""
        files_by_layout = defaultdict(list)
        for file, profile in self.findings.items():
            files_by_layout[
                tuple(profile.names),
                bool(profile.splits),
                self._readable and profile.line_end,
            ].append(file)
        return bind_to_session(
            self._spark,
            union_tables(
                self._cut(files, *layout) for layout, files in files_by_layout.items()
            ),
        )

    def _cut(
        self,
        files: list[str],
        column_names: tuple[str, ...],
        is_splittable: bool,
        line_separator: str | None,
    ) -> DataFrame:
        dialect = self._dialect
        schema = text_schema(f"_c{i}" for i in range(len(column_names)))
        # Disable column pruning: the parser mishandles doubled quotes in skipped fields. Unused columns are still not converted.
        options = QUOTE_OPTIONS | {
            "sep": dialect.delimiter,
            "multiLine": str(not is_splittable),
            "columnPruning": "false",
        }
        alias_exprs = [
            f"_c{i} AS {quoted(name)}" for i, name in enumerate(column_names)
        ]
        if is_splittable or line_separator:
            reader = (
                (self._in_splits if is_splittable else self._whole)
                .read.schema(schema)
                .options(**options)
            )
            records_df = reader.csv(
                list(map(literal_path, files)),
                encoding=charset(dialect.encoding),
                lineSep=line_separator,
            )
            split_key_exprs = (
                "_metadata.file_path AS _address",
                "_metadata.file_block_start AS _split",
            )
            return records_df.selectExpr(
                *split_key_exprs, f"{TASK_ROW_INDEX_EXPR} AS _record", *alias_exprs
            )

        def read_raw_records(
            file_uri: str, chunks: Iterator[bytes]
        ) -> Iterator[pa.RecordBatch]:
            for first_record, batch in FileValidator(
                plain_path(file_uri), dialect
            ).records(chunks):
                metadata = {
                    "_address": pa.repeat(file_uri, len(batch)),
                    "_record": first_record + np.arange(len(batch)),
                }
                yield pa.record_batch(metadata | {"text": pa.array(batch, pa.string())})

        records_df = map_files(
            self._whole,
            files,
            read_raw_records,
            "_address string, _record long, text string",
        )
        fields = F.inline(F.array(F.from_csv("text", schema.toDDL(), options)))
        return records_df.select("_address", "_record", fields).selectExpr(
            "_address", "0L AS _split", "_record", *alias_exprs
        )


def _repartition_unsplit_scan(df: DataFrame, num_scan_tasks: int) -> DataFrame:
    """Repartition a scan of a few large unsplit files across cores, so that only parsing runs at low parallelism."""
    spark = df.sparkSession
    estimated_splits = estimate_input_bytes(df) // get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, estimated_splits)
    return (
        df.repartition(num_partitions, ROW_ORDER)
        if num_partitions > 2 * num_scan_tasks
        else df
    )
