"""Small copies of the raw tables, deliberately corrupted and skewed. All edge-case values are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = """
    herbarium_sheets herbarium_taxa herbarium_images cryptogam_specimens cryptogam_catalog cryptogam_names
    cryptogam_images cryptogam_determinations fossil_records zoology_specimens zoology_images export_files
    label_dates herbarium_backlog zoology_additions
""".split()

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "\t",
    "\xa0\x1f",
    "\N{ZERO WIDTH SPACE}",
    "NA",
    " NA",
    "nan",
    "nan ",
    "none",
    "NONE",
    "?",
    "*",
    "-",
    "+",
    "0",
    "00",
    "000",
    "2000",
    ".0",
    "5.0",
    "5.0\n",
    "5.0 ",
    "5 .0",
    "7.0.0",
    "59.99",
    "60",
    "٣",
    "1e2",
    ": :a",
    " : a ::",
    "a\x85",
    "a\N{LINE SEPARATOR}b",
    "a\r",
    "a\rb",
    "a\r\nb",
    "a\nb\n",
    '"',
    '""',
    '"a" b',
    "\\",
    'a\\"',
    "#a",
    "a\x0b\x1bb",
    "\\" + "u001F",
    "🌿",
    "🌿 🌱a",
    "ÅÄÖ x",
    "ſ",
    "; a;b & c et ;",
    "/a/ /",
    "2024-03-10 02:30:00",
    "2024-11-03T01:30:00-18:00",
    "2024-1-1T0:0:0.123456789+1801",
    "2024-01-01T10:00",
    "2023-02-29",
    "1677",
    "2261-12-31 23:59:59-0100",
    "2020-01-01 24:00",
    "13/1/2020",
    "20200230",
    "0000",
    "59°'15''N,",
    "1°2''E 3°4'5'Wx",
    "MALE m",
    "adulx",
    "long text " * 30,
]
# These columns get the same value in a third of their table's rows.
SKEWED_COLUMNS = {
    "herbarium_sheets": [
        ["art_id"],
        ["herbarium_number"],
        ["country", "province"],
        ["collector", "insamlingsnummer", "startar", "startmanad", "startdag"],
    ],
    "herbarium_images": [["herbarienummer"], ["webb_file_ref_large"]],
    "cryptogam_specimens": [["katalog_id"]],
    "cryptogam_catalog": [["katalognamns_id"]],
    "cryptogam_names": [["ersatt_av_id"]],
    "cryptogam_images": [["fk_registreringsnummer"]],
    "cryptogam_determinations": [["registreringsnummer"]],
    "fossil_records": [["catalogue_id"]],
    "zoology_specimens": [["source_file", "catalog_number"]],
    "zoology_additions": [["source_file", "catalog_number"]],
    "zoology_images": [["source_file", "catalog_number"]],
}
HEADER = "Catalogue ID;Locality;Antal;type;Type;Locality"
# Each entry is (encoding, delimiter, lines to skip, content).
EDGE_CASE_FILES = [
    ("utf8", ";", 0, b""),
    ("UTF-8", ";", None, b"\xef\xbb\xbf"),
    ("utf8", ";", 2**31 - 1, b"a;b\n1;2\n"),
    ("utf8", ";", 1, b'title with a " in it\n\n\r\n' + HEADER.encode()),
    ("utf16", ";", 0, b"a\n"),
    ("utf8", ";;", 0, b"a\n"),
    ("utf8", "", 0, b"a\n"),
    ("utf8", '"', 0, b"a\n"),
    ("utf8", "\n", 0, b"a\n"),
    ("utf8", ";", -1, b"\xff"),
    ("utf8", ";", 1, b"\xe5\na\n"),
    ("utf8", ";", 0, b"a\n\xed\xa0\x80\n"),
    ("utf8", ";", 0, b'a\n1;2\n"open'),
    ("utf8", ";", 0, b'a;b\n1;"x""\n'),
    ("utf8", ";", 0, b"a;b\n1;2;\n"),
    (
        "LATIN1",
        "|",
        0,
        b"Catalogue ID|Utl\xe5nad|Djup m.\r\n1\x85|TRUE |1e999\r\n2|yes|-1.5E-2\r\n|",
    ),
    (
        None,
        "\\",
        0,
        b'Catalogue ID\\Antal\nx\\+3.0\ny\\ \n""\n \nz\\1234567890123456789',
    ),
    (None, "🌿", 0, "Catalogue ID🌿Locality🌿\n1🌿🌱🌿\n".encode()),
    (
        None,
        ";",
        0,
        f'{HEADER}\n"a"b"c;x\ry;"NA";t;T;z\r\r\nb"c;"1\r\n;""2"\n;;;;;\n"\\";\r'.encode(),
    ),
    (
        None,
        None,
        None,
        b'"Catalogue ID",Comments\n7,"' + b'say ""hi"", ' * 5000 + b'"\n',
    ),
]


def write_edge_case_tables(source, target, seed=7):
    rng = random.Random(seed)
    for name in TABLES:
        original = pq.read_table(f"{source}/{name}.parquet")
        rows = original.to_pylist()
        if name == "export_files":
            rows = _with_edge_case_files(rows)
        else:
            _corrupt(rows, original.schema, SKEWED_COLUMNS.get(name, []), rng)
        rng.shuffle(rows)
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], original.schema),
                table_dir / f"{part}.parquet",
            )
    return str(target)


def write_empty_tables(source, target):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)


def write_tables_from_rows(target, **rows):
    """Write the raw tables with only the given rows. Row IDs start at 1 and omitted data columns are null."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in TABLES:
        records = [
            {"row_id": row_id, "source_file": "made"} | row
            for row_id, row in enumerate(rows.get(name, ()), 1)
        ]
        schema = pq.read_schema(f"{source}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt(rows, schema, skewed_columns, rng):
    for columns in skewed_columns:
        hot_key_row = next(
            dict(row) for row in rows if all(row[column] for column in columns)
        )
        for row in rng.sample(rows, len(rows) * 2 // 5):
            row.update({column: hot_key_row[column] for column in columns})
    for row in rows:
        for field in schema:
            if field.name == "row_id":
                # Make the IDs sparse and partly negative while preserving their order.
                row["row_id"] = (row["row_id"] - 50) * 9973
            elif field.name != "source_file" and rng.random() < 0.1:
                is_string = field.type == pa.string()
                row[field.name] = rng.choice(
                    EDGE_CASE_VALUES
                    if is_string
                    else [None, *(r[field.name] for r in rows[:40])]
                )


def _with_edge_case_files(rows):
    for encoding, delimiter, skip_lines, content in EDGE_CASE_FILES:
        read_options = {
            "file_encoding": encoding,
            "field_delimiter": delimiter,
            "skip_lines": skip_lines,
        }
        rows.append(
            rows[0]
            | read_options
            | {"file_name": f"odd_{len(rows)}.csv", "file_bytes": content}
        )
    duplicates = [
        rows[0],
        rows[-1],
        rows[-2],
        rows[0] | {"file_bytes": rows[-2]["file_bytes"], "skip_lines": 0},
    ]
    return [row | {"file_id": 3 * index} for index, row in enumerate(rows + duplicates)]
