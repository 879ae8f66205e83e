"""Detect files with one valid record per line by scanning their splits with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, count

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import escape_regex
from vitrine.sources.csv_checks import Dialect, FileValidator, FileProfile
from vitrine.sources.encodings import charset
from vitrine.sources.scans import (
    TASK_ROW_INDEX_EXPR,
    SCAN_CONFIG_ERROR_MESSAGE,
    plain_path,
)
from vitrine.storage import literal_path

# Charsets that can be split into lines without decoding, each with a SQL predicate that validates `value`.
_ENCODING_CHECKS = {
    "UTF-8": "is_valid_utf8(value)",
    "ISO-8859-1": "true",
    "US-ASCII": r"NOT value RLIKE r'[^\x00-\x7f]'",
}


def profile_splittable_files(
    spark: SparkSession, files: Iterable[str], dialect: Dialect
) -> Iterator[FileProfile]:
    """Yield a profile for each file that can be read in this session's splits. Other files need a `FileValidator`."""
    charset_name = charset(dialect.encoding)
    if charset_name not in _ENCODING_CHECKS or not dialect.delimiter.isascii():
        return
    header_line_index = dialect.title_lines + next(
        number for number in count() if number not in dialect.skipped
    )
    lines_df = spark.read.text(list(map(literal_path, files))).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.expr(TASK_ROW_INDEX_EXPR).alias("line"),
        _strip_quoted_fields(F.col("value"), dialect.delimiter).alias("bare"),
    )
    # Spark's reader would drop a whitespace-only line, even though it is a record.
    is_blank_expr = r"binary(value) < X'21' AND value RLIKE r'\A[\x00- ]+\z'"
    leading_line_expr = f"IF(line <= {header_line_index} AND file_block_start = 0, struct(line, binary(value) AS text), NULL)"
    split_stats_df = lines_df.groupBy("file_path", "file_block_start").agg(
        F.expr("min(line) = 0 AS alone"),
        F.expr("count_if(value <> '') AS records"),
        F.expr(
            f"""every({_ENCODING_CHECKS[charset_name]} AND NOT contains(bare, '"') AND NOT ({is_blank_expr})) AS sound"""
        ),
        F.max(
            F.octet_length("bare")
            - F.octet_length(F.replace("bare", F.lit(dialect.delimiter)))
        ).alias("delimiters"),
        F.expr(f"sort_array(collect_list({leading_line_expr})).text AS opening"),
    )
    file_stats_df = split_stats_df.groupBy("file_path").agg(
        F.every("alone"),
        F.every("sound"),
        F.max("delimiters"),
        F.max("opening"),
        F.sort_array(F.collect_list(F.array("file_block_start", "records"))),
    )
    for (
        file_uri,
        one_split_per_task,
        is_valid,
        max_delimiters,
        leading_lines,
        split_counts,
    ) in file_stats_df.collect():
        if not one_split_per_task:
            raise RuntimeError(SCAN_CONFIG_ERROR_MESSAGE)
        validator, (split_offsets, record_counts) = FileValidator(
            plain_path(file_uri), dialect
        ), zip(*split_counts)
        if is_valid:
            validator.after_header(
                b"\n".join([*leading_lines, b""]).decode(dialect.encoding)
            )
            if max_delimiters < len(validator.names):
                split_first_records = list(
                    zip(split_offsets, accumulate(record_counts, initial=0))
                )
                yield FileProfile(
                    file_uri,
                    validator.names,
                    validator.header,
                    sum(record_counts),
                    None,
                    split_first_records,
                )


def _strip_quoted_fields(line: Column, delimiter: str) -> Column:
    non_delimiter = f"[^{escape_regex(delimiter)}]"
    quoted_field_pattern = (
        rf'"(?<!{non_delimiter}")[^"]*+(?:""[^"]*+)*+"(?!{non_delimiter})'
    )
    return F.when(
        line.contains('"'), F.regexp_replace(line, quoted_field_pattern, "")
    ).otherwise(line)
