"""Read a Darwin Core Archive using its descriptor, on any file system that Spark can read.

The driver reads only a ZIP file's central directory and descriptor. Spark's text source then splits the file as
usual, with the local header prefix as its line separator, so a task holds one compressed member in memory at a
time. A member larger than 2 GB compressed, which this library never writes, must be unpacked first.
"""

import csv
import io
import struct
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, zip_longest
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.columns import quoted
from vitrine.operators.projection import union_tables, union_with_source, text_schema
from vitrine.parallel import pickle_module_by_value
from vitrine.storage import HadoopFileSystem, literal_path

pickle_module_by_value(__name__)

DESCRIPTOR = "meta.xml"

# The local header prefix contains the signature, version, flags and compression method. The suffix ends with
# the lengths of the file name and the extra field that follow.
_HEADER_PREFIX_BYTES = 10
_HEADER_SUFFIX_FORMAT = "<16x2H"

_CHARACTERS_PER_BATCH = 4_000_000


class _TableLayout(NamedTuple):
    """A table's file locations, columns and CSV options, as declared in the descriptor."""

    locations: list[str]
    columns: dict[str, int]
    delimiter: str
    line_end: str
    encoding: str
    quote: str
    header_lines: int


def read_archive(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables of a ZIP file or an unpacked archive, keyed by the short name of their row type.

    Columns are strings, named after their terms. Each table also has its declared key as `id`. For a folder of
    volumes, each is read independently and the results are unioned, with the file name in a `volume` column.
    """
    fs = HadoopFileSystem(spark)
    if not fs.is_folder(path):
        return _read_zip(spark, path)
    if fs.exists(f"{path}/{DESCRIPTOR}"):
        with fs.open(f"{path}/{DESCRIPTOR}") as descriptor:
            return {
                row_type: _read_unpacked(spark, path, layout)
                for row_type, layout in _parse_layouts(descriptor.read()).items()
            }
    tables = defaultdict(dict)
    for name in fs.names(path):
        if name.lower().endswith(".zip"):
            for row_type, df in _read_zip(spark, f"{path}/{name}").items():
                tables[row_type][name] = df
    if not tables:
        raise ValueError(f"{path} has no {DESCRIPTOR}")
    return {
        row_type: union_with_source(volumes, "volume")
        for row_type, volumes in tables.items()
    }


def _short_name(term: str) -> str:
    return term.rpartition("/")[2]


def _parse_layouts(descriptor: bytes) -> dict[str, _TableLayout]:
    def parse_layout(table: ElementTree.Element) -> _TableLayout:
        column_elements = (
            table.findall("{*}id")
            + table.findall("{*}coreid")
            + table.findall("{*}field[@index]")
        )
        return _TableLayout(
            locations=[
                location.text for location in table.findall("{*}files/{*}location")
            ],
            columns={
                _short_name(column.get("term", "id")): int(column.get("index"))
                for column in column_elements
            },
            delimiter=table.get("fieldsTerminatedBy", ",").replace("\\t", "\t"),
            line_end=table.get("linesTerminatedBy", "\n")
            .replace("\\r", "\r")
            .replace("\\n", "\n"),
            encoding=table.get("encoding", "UTF-8"),
            quote=table.get("fieldsEnclosedBy", '"'),
            header_lines=int(table.get("ignoreHeaderLines", "0")),
        )

    tables = ElementTree.fromstring(descriptor).findall("*[@rowType]")
    return {_short_name(table.get("rowType")): parse_layout(table) for table in tables}


def _read_unpacked(spark: SparkSession, folder: str, layout: _TableLayout) -> DataFrame:
    if layout.header_lines > 1:
        raise ValueError(
            f"The files in {folder} have {layout.header_lines} header lines; at most one is supported"
        )
    quote_options = dict.fromkeys(
        ["quote", "escape", "charToEscapeQuoteEscaping"], layout.quote
    )
    reader = spark.read.schema(
        text_schema(f"_c{index}" for index in range(max(layout.columns.values()) + 1))
    )
    reader = reader.options(
        **quote_options,
        sep=layout.delimiter,
        encoding=layout.encoding,
        lineSep=layout.line_end,
    )
    paths = [literal_path(f"{folder}/{name}") for name in layout.locations]
    df = reader.csv(paths, header=bool(layout.header_lines), multiLine=True)
    return df.selectExpr(
        *(
            f"coalesce(_c{index}, '') AS {quoted(term)}"
            for term, index in layout.columns.items()
        )
    )


def _read_zip(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    def read_table(layout: _TableLayout) -> DataFrame:
        members_by_prefix = defaultdict(list)
        for name in layout.locations:
            if name not in members:
                raise FileNotFoundError(
                    f"{path} lacks {name}, which its descriptor lists"
                )
            member = members[name]
            members_by_prefix[
                member.extract_version, member.flag_bits, member.compress_type
            ].append(member)
        return union_tables(
            _read_members(spark, path, read_header_prefix(group[0]), group, layout)
            for group in members_by_prefix.values()
        )

    def read_header_prefix(member: zipfile.ZipInfo) -> str:
        file.seek(member.header_offset)
        return file.read(_HEADER_PREFIX_BYTES).decode("ascii")

    with HadoopFileSystem(spark).open(path) as file, zipfile.ZipFile(file) as archive:
        members = {member.filename: member for member in archive.infolist()}
        if DESCRIPTOR not in members:
            raise ValueError(f"{path} has no {DESCRIPTOR}")
        return {
            row_type: read_table(layout)
            for row_type, layout in _parse_layouts(archive.read(DESCRIPTOR)).items()
        }


def _read_members(
    spark: SparkSession,
    path: str,
    header_prefix: str,
    members: list[zipfile.ZipInfo],
    layout: _TableLayout,
) -> DataFrame:
    """Read the rows of members that share a header prefix, verifying each member's checksum."""
    members_by_name = {member.filename.encode(): member for member in members}

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for raw_member in (value for batch in batches for value in batch[0]):
            stream = io.BytesIO(raw_member.as_py())
            name_length, extra_length = struct.unpack(
                _HEADER_SUFFIX_FORMAT,
                stream.read(struct.calcsize(_HEADER_SUFFIX_FORMAT)),
            )
            if member := members_by_name.get(stream.read(name_length)):
                stream.seek(extra_length, io.SEEK_CUR)
                text = io.TextIOWrapper(
                    zipfile.ZipExtFile(stream, "r", member), layout.encoding, newline=""
                )
                records = csv.reader(
                    text,
                    delimiter=layout.delimiter,
                    quotechar=layout.quote or None,
                    strict=True,
                )
                yield from _to_record_batches(
                    islice(filter(None, records), layout.header_lines, None),
                    layout.columns,
                )

    members_df = spark.read.text(literal_path(path), lineSep=header_prefix).selectExpr(
        "binary(value) AS member"
    )
    return members_df.filter("length(member) > 0").mapInArrow(
        inflate, text_schema(layout.columns)
    )


def _to_record_batches(
    records: Iterable[list[str]], columns: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the declared columns in Arrow batches of a bounded size. Short records are padded with nulls."""

    def build_batch() -> pa.RecordBatch:
        column_values = dict(enumerate(zip_longest(*buffer)))
        nulls = [None] * len(buffer)
        return pa.record_batch(
            {
                term: pa.array(column_values.get(index, nulls), pa.string())
                for term, index in columns.items()
            }
        )

    buffer, buffered_chars = [], 0
    for fields in records:
        buffer.append(fields)
        buffered_chars += sum(map(len, fields)) + 16 * len(fields)
        if buffered_chars >= _CHARACTERS_PER_BATCH:
            yield build_batch()
            buffer, buffered_chars = [], 0
    if buffer:
        yield build_batch()
