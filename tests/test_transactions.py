import sqlite3
from contextlib import closing
from itertools import count

import pytest

from tests.beetles import EXPECTED_OUTPUT
from tests.support import to_multiset
from vitrine import DatasetError, publish
from vitrine.sinks.parquet_table import AppendTable
from vitrine.sinks.replacing import find_stale_outputs
from vitrine.sinks.transaction import (
    REPLACED,
    WRITTEN,
    Transaction,
    recover_transactions,
)
from vitrine.storage import HadoopFileSystem

TARGETS = ("one.txt", "own folder", "shared[folder]", "growing")


def read_visible_files(root):
    """Return file contents by path relative to `root`, skipping hidden files and directories."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if not any(part[0] == "." for part in path.parts)
    }


def write_generation(spark, root, text, **options):
    """In one transaction, replace a file, a dedicated directory and a shared one, and append to a fourth target."""
    fs, (file_path, *directories, append_dir) = HadoopFileSystem(spark), (
        f"{root}/{name}" for name in TARGETS
    )
    (root / TARGETS[2]).mkdir(parents=True, exist_ok=True)
    (root / TARGETS[2] / "notes").write_text("unrelated")
    with Transaction(spark, **options) as transaction:
        with transaction.staging(file_path) as staging:
            fs.write(f"{staging.path}/draft", text.encode())
            staging.replace_by_file(f"{staging.path}/draft")
        for directory in directories:
            with transaction.staging(directory) as staging:
                for name in ("same-name", f"part-{text}"):
                    fs.write(f"{staging.path}/draft/{name}", text.encode())
                staging.replace_by_folder(f"{staging.path}/draft")
        with transaction.staging(append_dir) as staging:
            staging.add_file(f"{append_dir}/{text}", text.encode())
    return read_visible_files(root)


def fail_on_event(failing_event, fail_at):
    event_counter = count(1)

    def listener(event, target):
        if event == failing_event and next(event_counter) == fail_at:
            raise InterruptedError(target)

    return listener


@pytest.fixture
def generations(spark, tmp_path):
    return [
        write_generation(spark, tmp_path / "model", text) for text in ("old", "new")
    ]


@pytest.mark.parametrize("failing", range(1, len(TARGETS) + 1))
def test_failed_write_rolls_back_and_removes_staging_files(spark, tmp_path, failing):
    before = write_generation(spark, tmp_path, "old")
    with pytest.raises(InterruptedError):
        write_generation(
            spark, tmp_path, "new", listener=fail_on_event(WRITTEN, failing)
        )
    recover_transactions(spark, *(f"{tmp_path}/{name}" for name in TARGETS))
    assert read_visible_files(tmp_path) == before and not list(
        tmp_path.glob(".*draft*")
    )


def test_recovery_completes_commit_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, generations
):
    original_rename = HadoopFileSystem.rename
    for allowed_renames in count():
        root, call_counter = tmp_path / str(allowed_renames), count()

        def rename_or_fail(fs, source, target):
            if next(call_counter) == allowed_renames:
                raise InterruptedError
            original_rename(fs, source, target)

        write_generation(spark, root, "old")
        try:
            with monkeypatch.context() as patch:
                patch.setattr(HadoopFileSystem, "rename", rename_or_fail)
                write_generation(spark, root, "new")
            break
        except InterruptedError:
            for _ in range(2):
                recover_transactions(spark, *(f"{root}/{name}" for name in TARGETS))
                assert read_visible_files(root) == generations[1]
    assert allowed_renames > 10


def test_recovery_completes_partial_directory_rename(
    spark, tmp_path, monkeypatch, generations
):
    original_rename = HadoopFileSystem.rename
    root = tmp_path / "store"

    def rename_partially(fs, source, target):
        if not target.endswith(TARGETS[1]):
            return original_rename(fs, source, target)
        fs.make_folder(target)
        original_rename(fs, f"{source}/same-name", f"{target}/same-name")
        raise InterruptedError

    write_generation(spark, root, "old")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "rename", rename_partially)
        write_generation(spark, root, "new")
    recover_transactions(spark, *(f"{root}/{name}" for name in TARGETS))
    assert read_visible_files(root) == generations[1]


def test_stale_outputs_are_reported_with_sizes(spark, tmp_path, generations):
    [(stale_dir, size)] = find_stale_outputs(spark, f"{tmp_path}/model/one.txt").items()
    assert stale_dir.endswith("/.one.txt.replaced") and size == len("old")


def with_occurrence_defaults(spec, overrides):
    return spec | {
        "occurrence": spec["occurrence"]
        | {"defaults": spec["occurrence"]["defaults"] | overrides}
    }


def test_dataset_replacement_is_all_or_nothing(spark, spec, out):
    publish_options = {
        "output_root": str(out),
        "progress_folder": str(out / ".progress"),
    }
    publish(
        spark,
        [with_occurrence_defaults(spec, {"institutionCode": "OLD"})],
        **publish_options,
    )
    before = read_visible_files(out)

    unwritable_spec = with_occurrence_defaults(spec, {"institutionCode": "BAD"})
    unwritable_spec["occurrence"]["load"] = spec["occurrence"]["load"] | {
        "encoding": "ascii"
    }
    with pytest.raises(DatasetError, match="Cannot write as ascii"):
        publish(spark, [unwritable_spec], **publish_options)
    assert read_visible_files(out) == before

    with pytest.raises(DatasetError):
        publish(spark, [spec], **publish_options, listener=fail_on_event(REPLACED, 1))
    for export in (out.parent / "exports").iterdir():
        export.write_text("The restart must not need this any more.")
    [result] = publish(spark, [spec], **publish_options)
    assert (out / "beetles.csv").read_text() == EXPECTED_OUTPUT and result.outputs[
        "occurrence"
    ].table.rows_inserted == 2
    stored_df = (
        AppendTable(spark, str(out / "tables/beetles"))
        .read()
        .selectExpr("left(occurrenceID, 3)")
    )
    assert to_multiset(stored_df) == [("EXM",), ("EXM",), ("OLD",), ("OLD",)]


def test_database_is_loaded_after_staging_and_before_outputs_are_replaced(
    spark, spec, out, tmp_path
):
    db_path = str(tmp_path / "museum.db")
    db_options = {
        "write_to_db": True,
        "database_dialect": "sqlite",
        "database_name": db_path,
        "database_table": "t",
    }
    spec["occurrence"]["load"] |= db_options | {"write_to_dwca": False}
    with closing(sqlite3.connect(db_path)) as connection:
        connection.execute("CREATE TABLE t (occurrenceID TEXT PRIMARY KEY)")
        with pytest.raises(DatasetError):
            publish(
                spark, [spec], output_root=str(out), listener=fail_on_event(WRITTEN, 2)
            )
        assert to_multiset(connection.execute("SELECT * FROM t")) == []
        connection.execute(
            "CREATE TRIGGER fault BEFORE INSERT ON t BEGIN SELECT RAISE(FAIL, 'refused'); END"
        )
        with pytest.raises(DatasetError, match="refused"):
            publish(spark, [spec], output_root=str(out))
    assert not list(out.rglob("*beetles*"))
