import csv
import io
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_VALUES
from tests.support import (
    to_multiset,
    collect_ordered,
    overridden,
    get_physical_plan,
    mock_remote_uri,
    table,
)
from vitrine.columns import ROW_ORDER, data_columns
from vitrine.operators.ordering import forward_fill
from vitrine.sinks.delimited import read_delimited_output, write_delimited
from vitrine.sources.delimited import open_delimited, read_delimited
from vitrine.sources.deliveries import audit_deliveries
from vitrine.sources.tables import read_table
from vitrine.storage import HadoopFileSystem


@pytest.fixture
def export(tmp_path):
    def write(text, name="export.csv", encoding="utf-8"):
        (tmp_path / name).write_bytes(text.encode(encoding))
        return str(tmp_path / name)

    return write


def test_parses_quotes_line_breaks_null_markers_and_short_records(spark, export):
    path = export('\N{BOM}a;b.c\n"x;""y""\nz"; 007 \n\n"NA";c:\\\n#short\n')
    df = read_delimited(spark, path, ";", "utf8")
    assert data_columns(df) == ["a", "b.c"]
    assert collect_ordered(df) == [
        ('x;"y"\nz', " 007 "),
        (None, "c:\\"),
        ("#short", None),
    ]
    assert (
        collect_ordered(read_delimited(spark, path, ";", markers=[""]), "a")[1] == "NA"
    )


def test_files_are_unioned_by_column_name_in_input_order(spark, export):
    first = export("x;år\r\n1;å\r\n", "z 1%.csv", "latin1")
    second = export("år;x;z\n2;3;4\n", "ä.csv", "latin1")
    df = read_delimited(spark, [first, second, first], ";", "latin1")
    assert collect_ordered(df) == [("1", "å", None), ("3", "2", "4"), ("1", "å", None)]


@pytest.mark.parametrize("encoding", ["utf8", "latin1"])
def test_parsed_sample_deliveries_match_pandas(spark, data_dir, tmp_path, encoding):
    files_df = read_table(spark, data_dir, "export_files")
    valid_df = files_df.join(
        audit_deliveries(files_df).where("status = 'ok'"), "file_id", "semi"
    )
    paths = []
    for file in valid_df.where(
        f"file_encoding = '{encoding}' AND field_delimiter = ';'"
    ).collect():
        paths.append(tmp_path / f"{file.file_id}.csv")
        paths[-1].write_bytes(file.file_bytes.split(b"\n", file.skip_lines or 0)[-1])

    expected = pd.concat(
        pd.read_csv(path, sep=";", encoding=encoding, dtype=str) for path in paths
    )
    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        df = read_delimited(spark, map(str, paths), ";", encoding)
        assert data_columns(df) == list(expected.columns)
        assert collect_ordered(df) == list(
            map(tuple, expected.where(expected.notna(), None).values)
        )


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_preserves_line_breaks_in_quoted_fields(spark, export, end):
    values = ["a\nb", "a\r\nb", "a\rb"]
    assert (
        collect_ordered(
            read_delimited(
                spark, export(end.join(f'"{value}"' for value in ["h", *values]))
            )
        )
        == values
    )


def test_header_only_file_returns_empty_dataframe(spark, export):
    df = read_delimited(spark, export("a,a,"))
    assert data_columns(df) == ["a", "a.1", "Unnamed: 2"] and df.isEmpty()


def test_raises_on_unreadable_sources(spark, export, tmp_path):
    with pytest.raises(ValueError, match="No source"):
        read_delimited(spark, [])
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="No header"):
        read_delimited(spark, export("\n"))
    with pytest.raises(Exception, match="more fields than its header"):
        read_delimited(spark, export("a,b\n1,2\n\n3,,5\n")).select("a").collect()


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("a,b,c\r\n1,x\n2,y\n", [("1", "x", None), ("2", "y", None)]),
        ("a,b\n1,2\r\n3,NA\r\n", [("1", "2"), ("3", None)]),
    ],
)
def test_supports_mixed_line_endings(spark, export, text, rows):
    assert collect_ordered(read_delimited(spark, export(text))) == rows


# These files are deliberately malformed.
@pytest.mark.parametrize("split_bytes", ["8", "128m"])
@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('a,b\n1,"x\n2,y\n3,z\n', "damaged.csv is cut off inside quotes"),
        ("a,b\nÅre,Växjö\n", "damaged.csv is not valid UTF-8"),
        ("a,b\n1,2,,LOST\n", "damaged.csv, record 1 has more fields"),
    ],
)
def test_malformed_file_error_includes_file_name(
    spark, export, text, message, split_bytes
):
    paths = [export("a\n1\n"), export(text, "damaged.csv", "latin1")]
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    ), pytest.raises(Exception, match=message):
        read_delimited(spark, paths).count()


def test_limit_avoids_reading_entire_file(spark, export):
    path = export("n\n" + "1\n" * 500_000 + 'å,"', encoding="latin1")
    assert collect_ordered(read_delimited(spark, path, limit=2)) == ["1", "1"]


def test_large_multiline_file_is_distributed_across_partitions(spark, tmp_path):
    values = [
        "plain",
        'a "b"\nc',
        "\n\n",
        '","\n"',
        "x\r\ny",
        "no quotes here\n" * 60,
        'ends in "',
    ]
    records = [(str(n), values[n % 7], f'{n}" tall') for n in range(1, 22)]
    quoted = [
        f'{n},"{value.replace(chr(34), 2 * chr(34))}",{height}'
        for n, value, height in records
    ]
    (tmp_path / "one.csv").write_bytes("\n\n".join(["n,text,height", *quoted]).encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "130"}):
        df = read_delimited(spark, str(tmp_path / "one.csv"), skip=[5, 20])
    actual = df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (*record, int(record[0])) for record in records if record[0] not in ("5", "20")
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert len({row.task for row in actual}) > 4


def test_declared_and_inferred_types(spark, export):
    path = export("id,n,x,flag,note\n007,1,1.5,True,\n8,,2,false,a\n")
    declared_df = read_delimited(spark, path, types={"n": "Int64", "absent": "int"})
    assert collect_ordered(declared_df, "id", "n") == [("007", 1), ("8", None)]
    inferred_df = read_delimited(spark, path, types={"id": "str"}, infer_types=True)
    assert collect_ordered(inferred_df) == [
        ("007", 1, 1.5, True, None),
        ("8", None, 2.0, False, "a"),
    ]
    with pytest.raises(Exception, match="x is declared int but holds: 1.5"):
        read_delimited(spark, path, types={"x": "int"}).collect()


def test_skip_and_limit_apply_per_file(spark, export):
    preamble_paths = [
        export(f"Title, with, commas\n\nand, more\nn\n{n}1\n{n}2\n{n}3\n", f"{n}.csv")
        for n in "ab"
    ]
    assert collect_ordered(read_delimited(spark, preamble_paths, skip=3, limit=2)) == [
        "a1",
        "a2",
        "b1",
        "b2",
    ]
    skip_list_path = export('junk\nn\n2\n"3\n3"\n4\n5\n6\n')
    assert collect_ordered(
        read_delimited(spark, skip_list_path, skip=[0, 2, 4, 99], limit=2)
    ) == ["3\n3", "5"]


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_row_order_is_independent_of_split_size(spark, export, split_bytes):
    path = export(
        "key,n\n" + "".join(f"{n if n % 400 == 0 else ''},{n}\n" for n in range(2000))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_delimited(spark, path, skip=range(1901, 2001))
        assert collect_ordered(forward_fill(df, "key")) == [
            (str(n // 400 * 400), str(n)) for n in range(1900)
        ]
        assert collect_ordered(
            read_delimited(spark, path, limit=1900)
        ) == collect_ordered(df)


def test_headers_differing_by_case_require_case_sensitive_session(spark, export):
    path = export("Type,type\na,b\n")
    with pytest.raises(ValueError, match="caseSensitive"):
        read_delimited(spark, path)
    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        assert collect_ordered(read_delimited(spark, path), "type") == ["b"]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('a\t\r\n"\\ #\0🌿'), min_size=30))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, values):
    pairs = list(zip(values + EDGE_CASE_VALUES, reversed(values + EDGE_CASE_VALUES)))
    df = table(spark, "a string, b string", pairs)
    location = write_delimited(df, str(tmp_path_factory.mktemp("text")), "\t")
    output_df = read_delimited_output(spark, location, df.drop(ROW_ORDER).schema, "\t")
    assert to_multiset(output_df) == to_multiset((a or "", b or "") for a, b in pairs)


def test_preserves_rows_with_single_empty_field(spark, tmp_path):
    df = table(spark, "a string", ["", None, "x"])
    location = write_delimited(df, str(tmp_path))
    assert to_multiset(
        read_delimited_output(spark, location, df.drop(ROW_ORDER).schema)
    ) == [("",), ("",), ("x",)]


@pytest.mark.parametrize("storage", ["mounted", "concatenating", "remote"])
def test_single_file_output_is_ordered_and_has_one_header(spark, tmp_path, storage):
    root = mock_remote_uri(spark, tmp_path) if storage == "remote" else tmp_path
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if storage == "concatenating":
        conf |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    for count in (900, 500):
        df = table(
            spark,
            "`a;b` string, unused int, n int",
            [('å"\n', 0, n) for n in range(count)],
        ).repartition(5)
        with overridden(spark, conf):
            path, options = f"{root}/new folder/out.csv", {
                "single_file": True,
                "one_writer": storage == "remote",
            }
            write_delimited(
                df, path, ";", "latin1", fields=["n", "absent", "a;b"], **options
            )
    with (tmp_path / "new folder" / "out.csv").open(
        encoding="latin1", newline=""
    ) as file:
        assert list(csv.reader(file, delimiter=";")) == [
            ["n", "a;b"],
            *([str(n), 'å"\n'] for n in range(500)),
        ]


def test_output_is_overwritten_only_after_successful_write(spark, tmp_path):
    def read_output():
        return to_multiset(
            spark.read.csv(str(tmp_path), header=True, pathGlobFilter="*.csv")
        )

    (tmp_path / "unrelated.txt").write_text("kept")
    write_delimited(
        table(spark, "a string", ["old", "older"]).repartition(2), str(tmp_path)
    )
    with pytest.raises(Exception, match="Cannot write as latin1"):
        write_delimited(
            table(spark, "a string", ["🌿"]), str(tmp_path), encoding="latin1"
        )
    assert read_output() == [("old",), ("older",)]
    write_delimited(table(spark, "a string", ["new"]), str(tmp_path))
    with pytest.raises(IsADirectoryError):
        write_delimited(
            table(spark, "a string", ["a file"]), str(tmp_path), single_file=True
        )
    assert (
        read_output() == [("new",)]
        and (tmp_path / "unrelated.txt").read_text() == "kept"
    )


def test_directory_and_single_file_outputs_overwrite_each_other(spark, tmp_path):
    path = tmp_path / "out"
    for run, single_file in enumerate([False, False, True, False]):
        write_delimited(
            table(spark, "run int", [run]), str(path), single_file=single_file
        )
        assert path.is_file() == single_file and to_multiset(
            spark.read.csv(str(path), header=True)
        ) == [(str(run),)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        ".out.replaced",
        "out",
    ]


@pytest.mark.parametrize("renames_done", [1, 3])
def test_rerun_recovers_from_interruption_between_renames(
    spark, tmp_path, monkeypatch, renames_done
):
    (tmp_path / "_notes").write_text("kept")
    write_delimited(table(spark, "a string", ["old"]), str(tmp_path))
    original_rename = HadoopFileSystem.rename
    completed = []

    def failing_rename(fs, source, target):
        if len(completed) == renames_done:
            raise InterruptedError
        completed.append(original_rename(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "rename", failing_rename)
        write_delimited(table(spark, "a string", ["stopped"]), str(tmp_path))
    write_delimited(table(spark, "a string", ["new"]), str(tmp_path))
    assert (
        to_multiset(spark.read.csv(str(tmp_path), header=True)) == [("new",)]
        and (tmp_path / "_notes").exists()
    )


def test_single_writer_fallback_requires_opt_in(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot join the parts of one file"):
        write_delimited(
            table(spark, "a int", [1]),
            f"{mock_remote_uri(spark, tmp_path)}/a.csv",
            single_file=True,
        )
    assert not list(tmp_path.iterdir())


def test_unmanaged_part_files_are_reported_and_preserved(spark, tmp_path):
    (tmp_path / "part-older.csv").write_text("a\n0\n")
    with pytest.raises(FileExistsError, match="part-older.csv"):
        write_delimited(table(spark, "a int", [1]), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["part-older.csv"]


def test_standard_csv_uses_native_reader_with_column_pruning(spark, export):
    plan = get_physical_plan(
        read_delimited(spark, export('a,b,c\r\n1,"x\ny",3\r\n')).select("b")
    )
    assert "FileScan csv [_c1" in plan and "Arrow" not in plan


def test_counts_rows_per_file_and_warns_on_file_without_records(spark, export, caplog):
    source = open_delimited(
        spark, [export("n\n1\n2\n\n3\n", "a.csv"), export("n\n", "b.csv")], skip=[2, 9]
    )
    assert list(source.rows_per_file.values()) == [source.rows.count(), 0] == [2, 0]
    assert (
        "No records in" in caplog.text
        and "b.csv" in caplog.text
        and "a.csv" not in caplog.text
    )


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_irregular_quoting_and_line_endings_match_csv_module(spark, export, delimiter):
    rng = random.Random(2)
    regular = [
        "",
        " ",
        "a",
        ' "a',
        'a"b',
        "\\",
        "\0",
        "#",
        '""',
        '" "',
        '""""',
        '"a""\\"',
        '"\n"',
        '"a\r\n"',
        '",\t\r"',
    ]
    irregular = ['"a" b', '"a" "b', '"a"b"c', '"" ', "\uffffx", '"\uffffx"', '"\r"']
    texts = []
    for i in range(8):
        fields, line_endings = (
            regular + irregular * (i > 3),
            [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]][i % 4],
        )
        lines = [
            delimiter.join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(300)
        ]
        header = ["\N{BOM}", "", "", "\N{BOM}\n", ""][i % 5] + delimiter.join(
            ['"x"', "y", "z"]
        )
        texts.append(
            header + "".join(rng.choice(line_endings) + line for line in lines)
        )

    parsed = (
        list(
            filter(
                None,
                csv.reader(io.StringIO(t.lstrip("\N{BOM}"), ""), delimiter=delimiter),
            )
        )
        for t in texts
    )
    expected = [
        tuple(value or None for value in [*fields, "", ""][:3])
        for records in parsed
        for fields in records[1:]
    ]
    paths = [export(text, f"{i}.csv") for i, text in enumerate(texts)]
    assert (
        collect_ordered(read_delimited(spark, paths, delimiter, markers=())) == expected
    )


@pytest.mark.parametrize(
    ("encoding", "delimiter"), [("utf-8-sig", "\t"), ("latin1", ";")]
)
def test_single_line_records_are_validated_and_read_in_splits(
    spark, export, encoding, delimiter
):
    rng = random.Random(3)
    fields = ["", " ", "å", "\\", "\0", "#", '""', '" "', '""""', '"å""\\"', '";\t"']
    lines = [
        delimiter.join([f"#{n}", *rng.choices(fields, k=n % 3)]) for n in range(1, 300)
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\r", "\n\n"])
        for line in [delimiter.join("åbc"), *lines]
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        df = read_delimited(
            spark,
            export(text, encoding=encoding),
            delimiter,
            encoding,
            skip=[7, 250],
            markers=(),
        )
    assert (
        "hashpartitioning" not in get_physical_plan(df)
        and "Arrow" not in get_physical_plan(df)
        and df.rdd.getNumPartitions() > 6
    )

    records = enumerate(csv.reader(lines, delimiter=delimiter), 1)
    expected = [
        (*(value or None for value in [*values, "", ""][:3]), n)
        for n, values in records
        if n not in (7, 250)
    ]
    assert sorted(map(tuple, df.collect()), key=lambda row: row[-1]) == expected
    assert data_columns(df) == [*"åbc"] and collect_ordered(df, "c") == [
        row[2] for row in expected
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_raises_when_files_are_packed_into_one_partition(
    spark, export, monkeypatch, encoding
):
    monkeypatch.setattr(
        "vitrine.sources.scans.side_session", lambda session, settings: session
    )
    paths = [export("n\n1\n", name, encoding) for name in ("a.csv", "b.csv")]
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}), pytest.raises(
        Exception, match="can be changed"
    ):
        read_delimited(spark, paths, encoding=encoding)


def test_large_partition_is_written_as_multiple_files_for_parallel_reads(
    spark, tmp_path
):
    df = spark.range(450_000, numPartitions=1).selectExpr("id", "'two\nlines' AS note")
    output_df = read_delimited_output(
        spark, write_delimited(df, str(tmp_path / "notes")), df.schema
    )
    assert len(output_df.inputFiles()) == 3
    assert to_multiset(
        output_df.groupBy("note").agg(F.count("*"), F.count_distinct("id"))
    ) == [("two\nlines", 450_000, 450_000)]
