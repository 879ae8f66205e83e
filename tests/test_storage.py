import pytest

from tests.support import to_multiset
from vitrine.session import bind_to_session, side_session
from vitrine.storage import HadoopFileSystem, ScratchSpace, fingerprint


def test_scratch_space_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch, ScratchSpace(
        spark, "test"
    ) as other_scratch:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert (
            scratch.path.startswith(checkpoint_dir)
            and scratch.path != other_scratch.path
        )
        saved_df = scratch.save(spark.range(2).toDF("a b.c"))
        assert to_multiset(saved_df) == [(0,), (1,)]
    assert not HadoopFileSystem(spark).exists(scratch.path) and HadoopFileSystem(
        spark
    ).exists(checkpoint_dir)


def test_writing_file_over_directory_raises(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(IsADirectoryError):
        HadoopFileSystem(spark).write_json(str(tmp_path / "taken"), {})


def test_fingerprint_detects_changes_in_subdirectories(spark, tmp_path):
    part_file = tmp_path / "table" / "part"
    part_file.parent.mkdir()
    part_file.write_text("a")
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    part_file.write_text("ab")
    assert fingerprint(spark, str(tmp_path)) != before


def test_side_session_inherits_config_without_modifying_parent(spark):
    child_session = side_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert child_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert (
        bind_to_session(spark, child_session.range(1)).sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        == "8"
    )
