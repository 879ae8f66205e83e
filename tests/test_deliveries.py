"""Check delivered file parsing against a character-by-character reference parser."""

import math
import random
import re

import pytest

from tests.support import (
    NULL_MARKERS,
    to_multiset,
    get_physical_plan,
    read_raw_rows,
    table,
)
from vitrine.datasets.accessions import HEADER_MAPPING
from vitrine.jobs import intake, publishing, streams
from vitrine.sources import deliveries

CODECS = {
    "utf8": "utf-8",
    "utf-8": "utf-8",
    "latin1": "latin-1",
    "iso-8859-1": "latin-1",
}
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def split_records(text, delimiter):
    """Parse delimited text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    in_field = False
    pos = 0
    while pos < len(text):
        if text[pos] == '"' and not in_field:
            quoted_match = re.compile(r'((?:[^"]|"")*+)"').match(text, pos + 1)
            if not quoted_match:
                return None
            field = quoted_match[1].replace('""', '"')
            in_field = True
            pos = quoted_match.end()
        elif text[pos] == delimiter:
            fields = [*fields, field]
            field = ""
            in_field = False
            pos = pos + 1
        elif text.startswith(("\n", "\r\n"), pos):
            records += [[*fields, field]] if fields or in_field else []
            fields = []
            field = ""
            in_field = False
            pos = text.index("\n", pos) + 1
        else:
            field = field + text[pos]
            in_field = True
            pos = pos + 1
    return records + ([[*fields, field]] if fields or in_field else [])


def read_file(file):
    """Return the status, header and records of a delivered file."""
    codec = CODECS.get(
        "utf8" if file["file_encoding"] is None else file["file_encoding"].lower()
    )
    delimiter = "," if file["field_delimiter"] is None else file["field_delimiter"]
    skip_lines = file["skip_lines"] or 0
    if not codec or len(delimiter) != 1 or delimiter in '"\r\n' or skip_lines < 0:
        return "bad_settings", None, []
    try:
        lines = file["file_bytes"].decode(codec).removeprefix("\N{BOM}").split("\n")
    except UnicodeDecodeError:
        return "bad_bytes", None, []
    records = split_records("\n".join(lines[skip_lines:]), delimiter)
    if not records:
        return "open_quote" if records is None else "no_header", None, []
    if max(map(len, records)) > len(records[0]):
        return "long_record", None, []
    return "ok", records[0], records[1:]


def cell(header, record, column):
    index = header.index(column) if column in header else len(record)
    return (
        record[index]
        if index < len(record) and record[index] not in NULL_MARKERS
        else None
    )


def iter_records(files, columns):
    for file in sorted(files, key=lambda file: file["file_id"]):
        _, header, records = read_file(file)
        for record_number, record in enumerate(records, 1):
            yield file["file_id"], record_number, *(
                cell(header, record, column) for column in columns
            )


@pytest.fixture(params=["data_dir", "odd_data_dir", "empty_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(folder):
    return read_raw_rows(folder, "export_files")


def test_records_are_aligned_by_header(spark, folder, files):
    assert to_multiset(intake.read_exports(spark, folder)) == to_multiset(
        iter_records(files, HEADER_MAPPING)
    )


def test_audit_reports_status_and_counts_per_file(spark, folder, files):
    def build_audit_row(file):
        status, header, records = read_file(file)
        counts = header and (
            len(header),
            len(records),
            sum(len(r) < len(header) for r in records),
        )
        return file["file_id"], file["file_name"], status, *(counts or [None] * 3)

    assert to_multiset(intake.audit_export_files(spark, folder)) == to_multiset(
        map(build_audit_row, files)
    )


def test_typed_read_casts_values_and_counts_failures(spark, folder, files):
    parsers = [
        lambda text: (
            int(text.removesuffix(".0"))
            if re.fullmatch(r"[+-]?[0-9]{1,18}(\.0)?", text)
            else None
        ),
        lambda text: (
            float(text)
            if re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
            else None
        ),
        lambda text: {"true": True, "false": False}.get(text.lower()),
    ]
    expected = []
    for record in iter_records(files, ["Catalogue ID", "Antal", "Djup m.", "Utlånad"]):
        values = [
            text and parse(text.strip()) for parse, text in zip(parsers, record[3:])
        ]
        expected.append(
            (*record[:3], *values, values.count(None) - record[3:].count(None))
        )
    assert to_multiset(intake.read_typed_exports(spark, folder)) == to_multiset(
        expected
    )


def test_infers_column_types(spark, folder, files):
    patterns = {
        "empty": "(?!)",
        "boolean": "(?ai:true|false)",
        "integer": "[+-]?[0-9]{1,18}",
        "double": NUMBER_PATTERN,
    }
    expected = []
    for file in files:
        _, header, records = read_file(file)
        for column in set(header or []):
            values = [
                text.strip()
                for record in records
                if (text := cell(header, record, column))
            ]
            matching_types = (
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, v) for v in values)
            )
            expected.append(
                (
                    file["file_id"],
                    column,
                    next(matching_types, "string"),
                    len(values),
                    len(records) - len(values),
                )
            )
    assert to_multiset(intake.infer_export_types(spark, folder)) == to_multiset(
        expected
    )


def test_partial_read_returns_selected_records(spark, folder, files):
    records = iter_records(files, ["Catalogue ID", "Species name", "Locality"])
    expected = [record for record in records if record[1] in (3, 4, *range(6, 14))]
    assert to_multiset(intake.read_partial_exports(spark, folder)) == to_multiset(
        expected
    )


def test_publishing_keeps_first_record_per_catalogue_number(spark, folder, files):
    expected = {}
    for record in iter_records(files, HEADER_MAPPING):
        values = [" ".join((text or "").split()) for text in record[2:]]
        catalogue_number, *rest = (
            "" if v in "None none NaN nan null NULL Null".split() else v for v in values
        )
        row = (
            f"MUS:Accessions:{values[0]}",
            "MUS",
            "Accessions",
            catalogue_number,
            "PreservedSpecimen",
            *rest,
        )
        expected.setdefault(values[0], row)
    expected.pop("", None)
    assert to_multiset(publishing.publish_from_files(spark, folder)) == to_multiset(
        expected.values()
    )


def test_stream_skips_redelivered_files(spark, folder, files):
    first_deliveries = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        first_deliveries.setdefault((file["file_name"], file["file_bytes"]), file)
    expected = iter_records(first_deliveries.values(), list(HEADER_MAPPING)[:5])
    assert to_multiset(streams.stream_export_files(spark, folder)) == to_multiset(
        expected
    )


def test_rejected_files_and_bad_values_are_reported(
    spark, odd_data_dir, tmp_path, caplog
):
    intake.read_exports(spark, odd_data_dir)
    for status in (
        "bad_settings",
        "bad_bytes",
        "open_quote",
        "no_header",
        "long_record",
    ):
        assert f"as {status}" in caplog.text
    intake.read_typed_exports(spark, odd_data_dir, str(tmp_path))
    invalid_df = spark.read.parquet(str(tmp_path)).filter("bad_values > 0")
    assert {"depth_m": "1e999"} in [row.bad_text for row in invalid_df.collect()]


def test_parser_matches_reference_on_fuzzed_quotes_and_line_endings(spark):
    rng = random.Random(4)
    tokens = ["a", "b", ";", ";", '"', '"', "\n", "\r\n", "\r", " ", "\\"]
    texts = [
        "a;b;c\n" * (n % 3) + "".join(rng.choices(tokens, k=n % 17))
        for n in range(5000)
    ]
    schema = """file_id bigint, file_name string, file_encoding string, field_delimiter string, skip_lines int,
        file_bytes binary"""
    deliveries_df = table(
        spark,
        schema,
        [(n, "", None, ";", n % 2, text.encode()) for n, text in enumerate(texts)],
    )
    files = [row.asDict() for row in deliveries_df.collect()]

    unpacked_df = deliveries.unpack_deliveries(deliveries_df, {"a": "a", "b": "b"})
    assert to_multiset(deliveries.get_accepted_records(unpacked_df)) == to_multiset(
        iter_records(files, "ab")
    )
    assert to_multiset(unpacked_df.select("file_id", "status").distinct()) == [
        (f["file_id"], read_file(f)[0]) for f in files
    ]


def test_files_can_be_listed_by_path(spark, tmp_path):
    contents = {"z å.csv": "a;b\n1;å\n", "empty.csv": "", "a.csv": "b\nx\n"}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode("latin1"))
    deliveries_df = deliveries.list_deliveries(
        spark, [str(tmp_path / name) for name in contents], "latin1", ";"
    )
    unpacked_df = deliveries.unpack_deliveries(deliveries_df, {"b": "b"})
    assert to_multiset(deliveries.get_accepted_records(unpacked_df)) == [
        (1, 1, "å"),
        (3, 1, "x"),
    ]
    assert to_multiset(deliveries.rejected_files(unpacked_df)) == [
        (2, "empty.csv", "no_header")
    ]
    assert "Python" not in get_physical_plan(unpacked_df)
    with pytest.raises(FileNotFoundError):
        deliveries.list_deliveries(spark, str(tmp_path / "absent.csv"))
