"""Parse many small delimited files, each with its own encoding, delimiter, title lines and header.

A delivery table has one row per file: `file_id`, `file_name`, `file_bytes`, and the sender's declared
`file_encoding`, `field_delimiter` and `skip_lines` (nulls default to UTF-8, comma and 0).

Spark's CSV reader supports one dialect per scan and cannot reject a whole file, so files are parsed
with JVM regular expressions built from each row's settings. Each file is accepted or rejected within
a single task, so validation needs no shuffle and an invalid file never blocks the others.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import ColumnNames, as_list, computed_once
from vitrine.functions.text import nullify_markers
from vitrine.functions.values import infer_narrowest_type
from vitrine.operators.ordering import with_order
from vitrine.operators.skew import ensure_parallelism
from vitrine.sources.scans import list_files

log = logging.getLogger(__name__)

ACCEPTED = "ok"

# The encoding names that a sender may declare, in lower case.
UTF8_NAMES = ("utf8", "utf-8")
LATIN1_NAMES = ("latin1", "iso-8859-1")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def list_deliveries(
    spark: SparkSession,
    paths: ColumnNames,
    encoding: str | None = None,
    delimiter: str | None = None,
    skip_lines: int | None = None,
) -> DataFrame:
    """Build a delivery table from stored files, numbered from 1 in list order. Raises if a path is missing."""
    files = [file for path in as_list(paths) for file in list_files(spark, path)]
    if not files:
        raise FileNotFoundError(f"No files in {paths}")
    listing = pa.table(
        {
            "file_id": range(1, len(files) + 1),
            "file_name": [file.rpartition("/")[2] for file in files],
            "path": files,
        }
    )
    contents_df = (
        spark.read.format("binaryFile")
        .load(sorted(set(files)))
        .select("path", "content")
    )
    # Use a left join because Spark skips empty files, which must still be reported.
    return (
        spark.createDataFrame(listing)
        .join(contents_df, "path", "left")
        .select(
            "file_id",
            "file_name",
            F.lit(encoding).cast("string").alias("file_encoding"),
            F.lit(delimiter).cast("string").alias("field_delimiter"),
            F.lit(skip_lines).cast("int").alias("skip_lines"),
            F.coalesce("content", F.lit(b"")).alias("file_bytes"),
        )
    )


def _decode(files_df: DataFrame) -> DataFrame:
    """Decode each file and strip its title lines. `body` is null if the settings or bytes are invalid."""
    encoding = F.lower(F.coalesce("file_encoding", F.lit(UTF8_NAMES[0])))
    delimiter = F.coalesce("field_delimiter", F.lit(","))
    title_lines = F.coalesce("skip_lines", F.lit(0))
    has_valid_settings = (
        encoding.isin(*UTF8_NAMES, *LATIN1_NAMES)
        & delimiter.rlike(r'\A[^"\r\n]\z')
        & (title_lines >= 0)
    )
    text = F.when(
        encoding.isin(*LATIN1_NAMES), F.decode("file_bytes", "ISO-8859-1")
    ).otherwise(F.try_validate_utf8(F.col("file_bytes").cast("string")))
    preamble_pattern = F.format_string(
        r"\A\x{FEFF}?(?:[^\n]*+\n?){0,%d}+", F.greatest(title_lines, F.lit(0))
    )
    return files_df.select(
        "file_id",
        "file_name",
        has_valid_settings.alias("usable"),
        F.format_string(r"\x{%x}", F.ascii(delimiter)).alias("delimiter"),
        F.when(has_valid_settings, F.regexp_replace(text, preamble_pattern, "")).alias(
            "body"
        ),
    )


def _parse(files_df: DataFrame) -> DataFrame:
    """Return each file's `status` and, for accepted files, the `header` and `records` of raw fields."""

    def build_pattern(template: str) -> Column:
        field = (
            rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^DELIMITER\r\n]++|\r(?!\n))*+'
        )
        return F.replace(
            F.lit(template.replace("FIELD", field)), F.lit("DELIMITER"), "delimiter"
        )

    record_template = "FIELD(?:DELIMITERFIELD)*+"
    # A record only fails to match on an unclosed quote; the remaining text is then captured as the last line.
    line_pattern = build_pattern(
        rf"\G(?:\r?\n)*+(?!\z)({record_template}(?=\r?\n|\z)|(?s:.+))"
    )
    field_pattern = build_pattern(r"\G(FIELD)(?:DELIMITER|\r\n\z)")
    lines_df = _decode(
        ensure_parallelism(files_df, "file_id", bytes_per_task=32 << 10)
    ).withColumn("lines", F.regexp_extract_all("body", line_pattern, 1))
    parsed_df = lines_df.withColumn(
        "rows",
        F.transform(
            "lines",
            lambda x: F.regexp_extract_all(
                F.concat(x, F.lit("\r\n")), field_pattern, 1
            ),
        ),
    )

    header = F.get("rows", 0)
    status = (
        F.when(~F.col("usable"), "bad_settings")
        .when(F.col("lines").isNull(), "bad_bytes")
        .when(
            ~F.rlike(
                F.try_element_at("lines", F.lit(-1)),
                build_pattern(rf"\A{record_template}\z"),
            ),
            "open_quote",
        )
        .when(header.isNull(), "no_header")
        .when(
            F.exists("rows", lambda fields: F.size(fields) > F.size(header)),
            "long_record",
        )
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    return computed_once(parsed_df.withColumn("status", status), "status").select(
        "file_id",
        "file_name",
        "status",
        F.when(is_accepted, F.transform(header, _unquote)).alias("header"),
        F.when(is_accepted, F.slice("rows", 2, F.size("rows"))).alias("records"),
    )


def _unquote(field: Column) -> Column:
    quoted_content, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def audit_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and, if accepted, its column and record counts."""
    short_records = F.filter(
        "records", lambda fields: F.size(fields) < F.size("header")
    )
    return _parse(files_df).select(
        "file_id",
        "file_name",
        "status",
        F.array_size("header").alias("n_columns"),
        F.array_size("records").cast("bigint").alias("n_records"),
        F.array_size(short_records).cast("bigint").alias("short_records"),
    )


def unpack_deliveries(
    files_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Explode files into one row per record. A file without records yields one row with a null `record_no`.

    `column_mapping` maps exact header names to column names. Missing columns and null markers become null. Split
    the result with `get_accepted_records` and `rejected_files`; materialize it first to avoid parsing twice.
    """
    field_indices = F.array(
        *(
            F.array_position("header", header).cast("int") - 1
            for header in column_mapping
        )
    )
    records_df = (
        _parse(files_df)
        .withColumn("places", field_indices)
        .select(
            "file_id",
            "file_name",
            "status",
            "places",
            F.posexplode_outer("records").alias("at", "fields"),
        )
    )
    projected_df = records_df.select(
        "file_id",
        "file_name",
        "status",
        (F.col("at") + 1).cast("bigint").alias("record_no"),
        *(
            _unquote(F.get("fields", F.col("places")[i])).alias(name)
            for i, name in enumerate(column_mapping.values())
        ),
    )
    cleaned_columns = {name: nullify_markers(name) for name in column_mapping.values()}
    return computed_once(projected_df.withColumns(cleaned_columns), *cleaned_columns)


def get_accepted_records(unpacked_df: DataFrame) -> DataFrame:
    records_df = unpacked_df.filter(F.col("record_no").isNotNull()).drop(
        "file_name", "status"
    )
    return with_order(records_df, "file_id", "record_no")


def rejected_files(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter(F.col("status") != ACCEPTED).select(
        "file_id", "file_name", "status"
    )


def report_rejections(rejected_df: DataFrame) -> dict[str, int]:
    """Log one warning per rejection status and return the file counts by status."""
    status_summaries = (
        rejected_df.groupBy("status").agg(F.count("*"), F.min("file_name")).collect()
    )
    for status, count, example_file in status_summaries:
        log.warning(
            "Rejected %d file(s) as %s, among them %s", count, status, example_file
        )
    return {status: count for status, count, _ in status_summaries}


def infer_delivery_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per accepted file and header name."""

    def build_column_struct(name: Column, index: Column) -> Column:
        # Prepend a null, excluded from the counts, so that a file without records still reports its header.
        values = F.array_prepend(
            F.transform("records", lambda fields: F.get(fields, index)), None
        )
        is_first_occurrence = F.array_position("header", name) == index + 1
        return F.struct(
            name.alias("column_name"),
            F.when(is_first_occurrence, values).alias("cells"),
        )

    values_df = (
        _parse(files_df)
        .select("file_id", F.inline(F.transform("header", build_column_struct)))
        .select("file_id", "column_name", F.explode("cells").alias("cell"))
        .withColumn("cell", _unquote(F.col("cell")))
        .withColumn("cell", nullify_markers("cell"))
    )
    return values_df.groupBy("file_id", "column_name").agg(
        infer_narrowest_type(F.col("cell")).alias("inferred_type"),
        F.count("cell").alias("n_values"),
        (F.count("*") - 1 - F.count("cell")).alias("n_missing"),
    )
