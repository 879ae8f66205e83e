import sqlite3
from contextlib import closing

import pytest

from tests.support import to_multiset, cleaned, read_raw_rows, table
from vitrine.jobs import loading
from vitrine.sinks import database, keyed
from vitrine.sinks.connections import DatabaseAddress
from vitrine.sinks.database import DatabaseTable
from vitrine.sinks.keyed import LoadReport
from vitrine.sinks.parquet_table import AppendTable, InsertOnlyTable, UpsertTable
from vitrine.storage import ScratchSpace

SOURCE_SCHEMA = "extra int, v double, k string"


@pytest.fixture
def connect(tmp_path):
    return DatabaseAddress("sqlite", str(tmp_path / "test.db")).connector()


def execute(connect, statement):
    with closing(connect()) as connection, connection:
        return connection.execute(statement).fetchall()


@pytest.fixture(params=["parquet", "database"])
def target(request, spark, tmp_path, connect):
    """Return an empty keyed table and a function that reads its rows."""
    if request.param == "parquet":
        sink = InsertOnlyTable(
            spark, str(tmp_path / "t"), "k", "k string, v double, note string"
        )
        return sink, lambda: to_multiset(sink.read())
    execute(connect, "CREATE TABLE t (k TEXT PRIMARY KEY, v REAL, note TEXT)")
    return DatabaseTable(
        connect, "t", "k", "sqlite", batch_size=2
    ), lambda: to_multiset(execute(connect, "SELECT * FROM t"))


def test_inserts_only_first_row_per_new_key(spark, target):
    sink, read_rows = target
    first_df = table(
        spark, SOURCE_SCHEMA, [(0, 1.0, "a"), (0, 2.0, "a"), (0, 3.0, None)]
    )
    second_df = table(
        spark,
        SOURCE_SCHEMA,
        [(0, 4.0, "a"), (0, None, "A"), (0, 6.0, "b"), (0, 7.0, "A")],
    )
    assert sink.insert_new(first_df) == LoadReport(3, 1, 1)
    assert sink.insert_new(second_df.repartition(3)) == LoadReport(4, 3, 2)
    assert sink.insert_new(second_df) == LoadReport(4, 3, 0)
    assert read_rows() == [("A", None, None), ("a", 1.0, None), ("b", 6.0, None)]
    if isinstance(sink, InsertOnlyTable):
        assert len(sink.versions.committed()) == 2


def test_existing_table_keeps_its_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InsertOnlyTable(spark, str(tmp_path), "k")
    InsertOnlyTable(spark, str(tmp_path), "k", "k string, note string")
    assert InsertOnlyTable(
        spark, str(tmp_path), "k", "k string, other int"
    ).columns() == ["k", "note"]


def test_resuming_interrupted_load_inserts_only_missing_rows(spark, tmp_path):
    batch_sizes = []

    def fail_on_second_batch(batch_df):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError

    df = table(spark, "k int", range(100))
    with pytest.raises(InterruptedError):
        InsertOnlyTable(
            spark, str(tmp_path), "k", "k int", 4, before_commit=fail_on_second_batch
        ).insert_new(df)
    sink = InsertOnlyTable(spark, str(tmp_path), "k", commits_per_load=3)
    committed_count = sink.read().count()
    assert 0 < committed_count == batch_sizes[0]
    assert sink.insert_new(df).rows_inserted == 100 - committed_count
    assert to_multiset(sink.read()) == to_multiset(df)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    sink = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(80, numPartitions=8).selectExpr(
        "IF(id = 79, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        sink.append(failing_df, "x")
    sink.append(spark.range(1), "x")
    assert (
        to_multiset(sink.append(spark.range(5), "x"))
        == to_multiset(sink.read())
        == [(0,)]
    )


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    schema = "k string, edited string, n int, v string"
    batches = [
        [("a", "2001", 1, "x"), ("b", None, 2, "x"), (None, "2001", 3, "x")],
        [("a", "2003", 4, None), ("a", "2002", 5, "y"), ("b", None, 6, "y")],
        [("a", None, 7, "z"), ("c", "1999", 8, "z")],
    ]
    sink = UpsertTable(spark, str(tmp_path), "k", ["edited", "n"], schema)
    for batch_index in order:
        sink.merge(table(spark, schema, batches[batch_index]))
    assert to_multiset(sink.read()) == [
        ("a", "2003", 4, None),
        ("b", None, 6, "y"),
        ("c", "1999", 8, "z"),
    ]


def test_failed_batch_rolls_back_and_earlier_batches_stay_committed(spark, connect):
    execute(connect, "CREATE TABLE t (k INTEGER PRIMARY KEY)")
    execute(
        connect,
        "CREATE TRIGGER fault BEFORE INSERT ON t WHEN new.k = 25 BEGIN SELECT RAISE(FAIL, 'refused'); END",
    )
    sink = DatabaseTable(connect, "t", "k", "sqlite", batch_size=10, connections=1)
    df = table(spark, "k int", range(50))
    with pytest.raises(Exception, match="refused"):
        sink.insert_new(df)
    assert execute(connect, "SELECT count(*) FROM t") == [(20,)]
    execute(connect, "DROP TRIGGER fault")
    assert sink.insert_new(df).rows_inserted == 30


def test_missing_database_table_raises(spark, connect):
    with pytest.raises(sqlite3.OperationalError):
        DatabaseTable(connect, "absent", "k", "sqlite").insert_new(
            table(spark, "k int", [1])
        )


def test_reconcile_reports_rows_skipped_or_coerced_by_database(spark, connect):
    execute(
        connect,
        "CREATE TABLE t (k TEXT COLLATE NOCASE PRIMARY KEY, n INTEGER, count INTEGER NOT NULL)",
    )
    input_rows = [(1, "b", "many"), (2, "B", "1"), (3, "c", "3.0"), (4, "d", None)]
    df = table(spark, "n int, k string, count string", input_rows)
    sink = DatabaseTable(connect, "t", "k", "sqlite")
    assert sink.insert_new(df) == LoadReport(4, 4, 2)
    outcomes = to_multiset(sink.reconcile(df, "n"))
    assert [row[2] for row in outcomes] == ["stored", "skipped", "coerced", "skipped"]
    assert [row[3] for row in outcomes[1:]] == [
        "UNIQUE constraint failed: t.k",
        "count '3.0' was stored as '3'",
        "NOT NULL constraint failed: t.count",
    ]


def test_inserts_later_row_when_earlier_rows_are_rejected_and_keeps_hot_key_split(
    spark, connect, monkeypatch
):
    monkeypatch.setattr(database, "ROWS_PER_KEY", 5)
    row_counts = []
    original_insert = DatabaseTable._inserted
    monkeypatch.setattr(
        DatabaseTable,
        "_inserted",
        lambda self, df: row_counts.append(df.count()) or original_insert(self, df),
    )
    execute(connect, "CREATE TABLE t (k INTEGER UNIQUE, name TEXT NOT NULL)")
    input_rows = [("7", None), ("7", "second"), ("007", "third")]
    input_rows += [("1", None)] * 300 + [("01", f"n{n}") for n in range(300)]
    sink = DatabaseTable(connect, "t", "k", "sqlite", connections=2)
    report = sink.insert_new(table(spark, "k string, name string", input_rows))
    assert report.rows_inserted == 2 and sum(row_counts) == 13
    assert to_multiset(execute(connect, "SELECT * FROM t")) == [
        (1, "n0"),
        (7, "second"),
    ]


def test_mysql_load_uses_insert_ignore_and_collects_warnings(spark):
    class FakeMySQLConnection:
        """Fake connection and cursor that accepts only the expected statements and returns a synthetic warning."""

        description, rowcount = [("k",), ("v",)], 1

        def cursor(self):
            return self

        def execute(self, statement):
            assert statement in (
                "SELECT * FROM `museum`.`t` WHERE 1 = 0",
                "SHOW WARNINGS",
            )

        def executemany(self, statement, rows):
            assert (
                statement
                == "INSERT IGNORE INTO `museum`.`t` (`v`, `k`) VALUES (%s, %s)"
            )
            assert rows == [(None, "a")]

        def fetchall(self):
            return [("Warning", 1265, "Data truncated")]

        close = commit = rollback = cursor

    sink = DatabaseTable(FakeMySQLConnection, "museum.t", "k")
    report = sink.insert_new(table(spark, SOURCE_SCHEMA, [(0, float("nan"), "a")]))
    assert report == LoadReport(1, 1, 1, {"Warning 1265: Data truncated": 1})
    assert to_multiset(sink.warnings.drop("connection")) == [
        (1, "Warning 1265", "Data truncated")
    ]


@pytest.mark.parametrize(
    ("job", "export"),
    [
        (loading.load_with_database_rules, "zoology_specimens"),
        (loading.load_hand_typed_additions, "zoology_additions"),
    ],
)
@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir", "empty_data_dir"])
def test_parallel_load_matches_sequential_load(
    spark, request, tmp_path, connect, folder, job, export
):
    input_dir = request.getfixturevalue(folder)
    execute(connect, f"CREATE TABLE occurrence ({loading.CATALOGUE_TABLE_DDL})")
    with closing(connect()) as connection, connection:
        for row in sorted(
            read_raw_rows(input_dir, export), key=lambda row: row["row_id"]
        ):
            columns = [
                "catalog_number",
                "scientific_name",
                "individual_count",
                "coll_year",
                "locality",
            ]
            catalogue_number, *rest = (cleaned(row.get(column)) for column in columns)
            values = (
                f"{row['source_file']}:{catalogue_number}",
                row["row_id"],
                row["source_file"],
                catalogue_number,
                *rest,
            )
            connection.execute(
                "INSERT OR IGNORE INTO occurrence VALUES (?, ?, ?, ?, ?, ?, ?, ?)",
                values,
            )

    report_df = job(spark, input_dir, str(tmp_path))
    inserted_df = report_df.filter("outcome <> 'skipped'").select("row_id")
    assert to_multiset(inserted_df) == to_multiset(
        execute(connect, "SELECT row_id FROM occurrence")
    )


@pytest.mark.parametrize(
    ("words", "most"), [(keyed.REPEAT_WORDS, 400), (1, 5000)], ids=["roomy", "full"]
)
def test_only_candidate_duplicates_are_shuffled_and_materialized(
    spark, as_if_large, monkeypatch, words, most
):
    monkeypatch.setattr(keyed, "REPEAT_WORDS", words)
    keys = [*map(str, range(4900)), *map(str, range(98)), None, None]
    with ScratchSpace(spark, "rows") as scratch:
        df = scratch.save(table(spark, "n long, k string", enumerate(keys)))
        deduplicated_df = keyed.MaterializedRows(df, scratch, reused=True).first_rows(
            "k"
        )
        assert to_multiset(deduplicated_df) == [*enumerate(keys[:4900]), (4998, None)]
        rewritten_df = spark.read.schema(df.schema).parquet(
            *set(deduplicated_df.inputFiles()) - set(df.inputFiles())
        )
        assert 99 <= rewritten_df.dropna(subset="n").count() < most
