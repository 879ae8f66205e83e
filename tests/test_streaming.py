"""Streaming tests that run each micro-batch twice to simulate a crash between writing and committing it."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, table
from vitrine.columns import ROW_ORDER
from vitrine.datasets import herbarium
from vitrine.operators import skew
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.spec import DatasetSpec
from vitrine.sinks.parquet_table import AppendTable, InsertOnlyTable
from vitrine.sources.tables import with_arrival_order, read_table
from vitrine.streaming.datasets import OccurrenceStream
from vitrine.streaming.files import FileIngestor
from vitrine.streaming.keys import insert_new_keys
from vitrine.streaming.media import MediaMatcher
from vitrine.streaming.records import RecordAssembler
from vitrine.streaming.replay import TableReplay, backfill, run_available_now
from vitrine.streaming.totals import RunningTotals


class FileStreamSource:
    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.spark = spark
        self.folder = str(input_dir)
        self.schema = schema
        self.stream = with_arrival_order(
            spark.readStream.schema(schema).parquet(self.folder)
        )

    def deliver(self, *rows):
        table(self.spark, self.schema, rows).drop(ROW_ORDER).write.mode(
            "append"
        ).parquet(self.folder)


def run_and_replay_last_batch(writer, base_dir):
    """Process available data, then delete the latest checkpoint commit and restart to replay that batch."""
    run_available_now(writer)
    last_commit = max(Path(base_dir).rglob("commits/[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)
    run_available_now(writer)


def test_keys_are_inserted_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "row_id bigint, k string")
    sink = InsertOnlyTable(spark, str(tmp_path / "out"), "k", source.schema)
    for rows in ([(2, "a"), (1, "a"), (3, None)], [(4, "a"), (5, "A")]):
        source.deliver(*rows)
        run_and_replay_last_batch(insert_new_keys(source.stream, sink), tmp_path)
    assert to_multiset(sink.read()) == [(1, "a"), (5, "A")]


def test_duplicate_files_are_skipped_even_if_original_was_rejected(spark, tmp_path):
    options_ddl = "file_encoding string, field_delimiter string, skip_lines int"
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        f"file_id bigint, file_name string, file_bytes binary, {options_ddl}",
    )
    valid_bytes = b"h\n1\n"
    latin1_bytes = b"h\n\xe5\n"
    defaults = (None, None, None)
    for files in (
        [
            (2, "a", valid_bytes, *defaults),
            (1, "a", valid_bytes, *defaults),
            (3, "b", latin1_bytes, *defaults),
        ],
        [
            (4, "a", valid_bytes, *defaults),
            (5, "b", latin1_bytes, "latin1", None, None),
            (6, "c", valid_bytes, *defaults),
        ],
    ):
        source.deliver(*files)
        ingestor = FileIngestor(spark, str(tmp_path / "out"), {"h": "value"})
        run_and_replay_last_batch(ingestor.writer(source.stream), tmp_path)
    assert to_multiset(ingestor.records()) == [(1, 1, "1"), (6, 1, "1")]
    assert to_multiset(ingestor.rejected()) == [(3, "b", "bad_bytes")]


def test_images_are_buffered_across_restarts_until_specimen_arrives(spark, tmp_path):
    images = FileStreamSource(spark, tmp_path / "images", "k string, file string")
    specimens = FileStreamSource(spark, tmp_path / "known", "k string")
    batches = [
        (
            [("early", "1"), ("early", "1"), ("never", "2"), (None, "3")],
            ["late", None],
            [],
        ),
        ([("late", "4")], ["other"], [("late", "4")]),
        (
            [],
            ["early", "early", "late"],
            [("early", "1"), ("early", "1"), ("late", "4")],
        ),
    ]
    for new_images, new_specimens, expected_matches in batches:
        images.deliver(*new_images)
        specimens.deliver(*new_specimens)
        matcher = MediaMatcher(
            images.stream, specimens.stream, "k", str(tmp_path / "out")
        )
        run_and_replay_last_batch(matcher.writer(), tmp_path)
        assert to_multiset(matcher.released()) == expected_matches
    assert to_multiset(matcher.waiting()) == [("never", "2")]
    expected_buffered = [("early", "1"), ("early", "1"), ("never", "2")]
    assert (
        to_multiset(AppendTable(spark, str(tmp_path / "out" / "early")).read())
        == expected_buffered
    )


def test_micro_batch_lookup_join_salts_hot_keys(
    spark, odd_data_dir, tmp_path, monkeypatch, as_if_large
):
    salted_spy = Mock(wraps=skew._salted)
    monkeypatch.setattr(skew, "_salted", salted_spy)
    tables = {
        name: read_table(spark, odd_data_dir, name)
        for name in ("herbarium_sheets", "herbarium_taxa")
    }
    replay = TableReplay(tables["herbarium_sheets"], "row_id", deliveries=1)
    replay.deliver_next()
    streaming_tables = tables | {"herbarium_sheets": replay.stream}
    output = OccurrenceStream(
        spark, herbarium.VASCULAR_PLANTS, streaming_tables.get, str(tmp_path)
    )
    run_and_replay_last_batch(output.writer(), tmp_path)
    assert salted_spy.called
    expected_df = DatasetPlan(
        spark, DatasetSpec.parse(herbarium.VASCULAR_PLANTS), tables.get
    ).occurrences()
    assert to_multiset(output.stored().drop("row_id")) == to_multiset(expected_df)


def test_continuation_rows_merge_across_batches_without_keys(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "row_id bigint, k string, genus string, note string"
    )
    for rows in (
        [(1, None, "lost", "0")],
        [(2, "b", None, ""), (3, "a", None, "1")],
        [(4, None, None, "2")],
        [(5, None, "Aus", "3"), (6, "b", "Bus", "4"), (7, "a", "later", "5")],
    ):
        source.deliver(*rows)
        assembler = RecordAssembler(
            source.stream.drop("row_id"), "k", {"note": "|"}, str(tmp_path / "out")
        )
        run_and_replay_last_batch(assembler.writer(), tmp_path)
    assert to_multiset(assembler.table.read()) == [
        ("a", "Aus", "1|2|3|5", 4),
        ("b", "Bus", "|4", 2),
    ]


def test_late_rows_are_counted_once_in_correct_group(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "month string, n int")
    for rows in ([("2024-01", 1), ("1999-01", 2)], [("2024-02", 4)], [("1999-01", 8)]):
        source.deliver(*rows)
        totals = RunningTotals(
            source.stream, "month", [F.sum("n").alias("n")], str(tmp_path / "out")
        )
        run_and_replay_last_batch(totals.writer(), tmp_path)
    assert to_multiset(totals.table.read()) == [
        ("1999-01", 2, 10),
        ("2024-01", 1, 1),
        ("2024-02", 1, 4),
    ]


@pytest.mark.parametrize("deliveries", [1, 4])
def test_replay_delivers_all_rows_in_order(spark, tmp_path, deliveries):
    replay = TableReplay(spark.range(100).repartition(3), "id", deliveries)
    batches = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_multiset(batch_df))
    )
    backfill([replay], writer.option("checkpointLocation", str(tmp_path)))
    assert len(batches) == deliveries
    assert sum(batches, []) == [(n,) for n in range(100)]
