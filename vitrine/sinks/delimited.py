"""Write delimited text that round-trips losslessly, in any encoding that the JVM supports."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.columns import (
    ROW_ORDER,
    assign_columns,
    col,
    data_columns,
    quoted,
    text_columns,
)
from vitrine.operators.projection import select_fields
from vitrine.session import bind_to_session, side_session
from vitrine.sinks.splice import can_splice, require_splicing, splice
from vitrine.sinks.transaction import Transaction, stage_parquet, within
from vitrine.sources.delimited import QUOTE_OPTIONS, read_delimited
from vitrine.sources.encodings import STANDARD_CHARSETS, charset
from vitrine.storage import FileInfo, HadoopFileSystem

BAD_CODE_POINT = "bad_code_point"
# Fields may contain line breaks, so part files are not splittable. This caps the records per file
# unless the session sets its own limit.
RECORDS_PER_PART = 200_000

# These settings enable all JVM charsets and make `encode` replace unencodable characters instead of failing.
_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
# Charsets that write a byte order mark (BOM), mapped to the equivalent codec without one.
_CODECS_WITHOUT_BOM = {"UTF-16": "utf-16-be", "X-UTF-32BE-BOM": "utf-32-be"}


def _dialect(delimiter: str, encoding: str) -> dict[str, str]:
    return {
        "sep": delimiter,
        "encoding": charset(encoding),
        "lineSep": "\n",
    } | QUOTE_OPTIONS


def _build_write_options(
    df: DataFrame, delimiter: str, encoding: str
) -> dict[str, str]:
    # Quote empty values in single-column output, because an empty line is not read as a record.
    empty_options = dict.fromkeys(
        ["emptyValue", "nullValue"], '""' if len(data_columns(df)) == 1 else ""
    )
    whitespace_options = dict.fromkeys(
        ["ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], "false"
    )
    return _dialect(delimiter, encoding) | empty_options | whitespace_options


def format_header(df: DataFrame, delimiter: str) -> str:
    header = io.StringIO()
    csv.writer(header, delimiter=delimiter, lineterminator="\n").writerow(
        data_columns(df)
    )
    return header.getvalue()


def format_record(df: DataFrame, delimiter: str) -> Column:
    """Serialize each row as `csv_writer` would, without the line terminator."""
    return F.to_csv(
        F.struct(*map(quoted, data_columns(df))),
        _build_write_options(df, delimiter, "utf-8"),
    )


def csv_writer(
    df: DataFrame, delimiter: str, encoding: str = "utf-8"
) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace, doubles embedded quotes and writes nulls as empty fields."""
    return df.drop(ROW_ORDER).write.options(
        **_build_write_options(df, delimiter, encoding)
    )


def validate_text_format(
    spark: SparkSession, path: str, encoding: str, single_file: bool, one_writer: bool
) -> None:
    """Raise if the JVM does not support the encoding or the file system does not support the output format."""
    if not spark._jvm.java.nio.charset.Charset.isSupported(charset(encoding)):
        raise ValueError(f"Text cannot be written in the encoding {encoding!r}")
    if single_file and not one_writer:
        require_splicing(spark, path, "a folder of part files")


def write_delimited(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    *,
    fields: Iterable[str] | None = None,
    single_file: bool = False,
    one_writer: bool = False,
    set_aside: str | None = None,
    transaction: Transaction | None = None,
) -> str:
    """Write delimited text and return `path`. Existing output is replaced only once the write is complete.

    The default output is a folder of part files, each with a header. With `single_file`, rows are sorted
    globally and the parts are concatenated after one header. If the file system cannot concatenate files, this
    fails before anything is written, unless `one_writer` allows a single task to sort and write the file.

    Unencodable characters are never replaced; they fail the write. If `set_aside` names a folder, the affected
    rows are instead quarantined there unchanged as Parquet, each with its lowest `bad_code_point`.
    """
    spark = df.sparkSession
    df = select_fields(df, fields)
    validate_text_format(spark, path, encoding, single_file, one_writer)
    if (header := format_header(df, delimiter)).encode(encoding, "replace").decode(
        encoding
    ) != header:
        raise ValueError(f"Cannot write as {encoding}: {header}")
    if charset(encoding) != "UTF-8":
        df = bind_to_session(side_session(spark, _LEGACY_CHARSET_CONF), df)

    row_text = F.concat_ws(" ", *map(col, text_columns(df)))
    bad_code_point = _min_unencodable_code_point(row_text, encoding)
    with within(
        transaction, spark, *filter(None, [path, set_aside])
    ) as txn, txn.staging(path) as staging:
        if set_aside:
            rejected_df = assign_columns(
                df.filter(bad_code_point.isNotNull()), {BAD_CODE_POINT: bad_code_point}
            )
            stage_parquet(rejected_df.drop(ROW_ORDER), set_aside, txn)
            df = df.filter(bad_code_point.isNull())
        else:
            error_message = F.format_string(
                "Cannot write as %s: U+%04X in %.200s",
                F.lit(encoding),
                bad_code_point,
                row_text,
            )
            df = df.filter(
                F.when(bad_code_point.isNull(), True).otherwise(
                    F.raise_error(error_message).isNull()
                )
            )

        parts_dir = f"{staging.path}/parts"
        if single_file:
            staging.replace_by_file(
                _write_single_file(df, parts_dir, delimiter, encoding)
            )
        else:
            max_records = (
                int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
                or RECORDS_PER_PART
            )
            csv_writer(df, delimiter, encoding).option(
                "maxRecordsPerFile", max_records
            ).csv(parts_dir, header=True)
            staging.replace_by_folder(parts_dir)
    return path


def _min_unencodable_code_point(text: Column, encoding: str) -> Column:
    """Return the lowest code point that does not round-trip through the charset, or null if there is none."""
    charset_name = charset(encoding)
    if "UTF-" in charset_name:
        return F.lit(None).cast("int")

    def is_unencodable(value: Column) -> Column:
        return F.decode(F.encode(value, charset_name), charset_name) != value

    return F.when(
        is_unencodable(text),
        F.ascii(
            F.array_min(F.filter(F.array_distinct(F.split(text, "")), is_unencodable))
        ),
    )


def _write_single_file(
    df: DataFrame, parts_dir: str, delimiter: str, encoding: str
) -> str:
    spark = df.sparkSession
    fs = HadoopFileSystem(df.sparkSession)
    sort_key = ROW_ORDER if ROW_ORDER in df.columns else F.lit("any")
    if not can_splice(spark, parts_dir):
        csv_writer(
            df.repartition(1).sortWithinPartitions(sort_key), delimiter, encoding
        ).csv(parts_dir, header=True)
        return fs.part_files(parts_dir)[0].path
    body_encoding = _CODECS_WITHOUT_BOM.get(charset(encoding), encoding)
    csv_writer(df.orderBy(sort_key), delimiter, body_encoding).csv(parts_dir)
    header = (
        ("" if body_encoding == encoding else "\N{BOM}") + format_header(df, delimiter)
    ).encode(body_encoding)
    fs.write(f"{parts_dir}/header", header)
    return splice(
        spark, [FileInfo(f"{parts_dir}/header", len(header)), *fs.part_files(parts_dir)]
    )


def read_delimited_output(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the output of `write_delimited`, returning empty text fields as empty strings."""
    if charset(encoding) not in STANDARD_CHARSETS:
        df = read_delimited(spark, path, delimiter, encoding, markers=())
        return df.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        ).fillna("")
    reader = spark.read.schema(schema).options(**_dialect(delimiter, encoding))
    return reader.csv(path, header=True, multiLine=True).fillna("")
