"""Concatenate the part files of a distributed write without reading them on the driver."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from vitrine.parallel import pickle_module_by_value
from vitrine.storage import FileInfo, HadoopFileSystem

pickle_module_by_value(__name__)

_CHUNK_BYTES = 8 << 20


def can_splice(spark: SparkSession, folder: str) -> bool:
    """Return True on HDFS, which has native concat, and on mounted file systems; False on object stores."""
    fs = HadoopFileSystem(spark)
    return fs.can_concat(folder) or fs.mounted_path(folder) is not None


def require_splicing(spark: SparkSession, path: str, alternative: str) -> None:
    """Raise if the file cannot be written in parallel, rather than silently fall back to a single task."""
    if not can_splice(spark, path):
        raise ValueError(
            f"The storage of {path} cannot join the parts of one file. Write {alternative} instead, "
            "or set one_writer to let a single task write all of it"
        )


def splice(spark: SparkSession, parts: Sequence[FileInfo]) -> str:
    """Concatenate the part files of one staging folder and return the result's path. The parts may be consumed."""
    fs = HadoopFileSystem(spark)
    paths = [part.path for part in parts if part.size]
    if len(paths) == 1:
        return paths[0]
    output_path = f"{paths[0]}.spliced"
    if fs.can_concat(output_path):
        fs.concat(paths, output_path)
        return output_path

    target = fs.mounted_path(output_path)
    offsets = accumulate((part.size for part in parts), initial=0)
    open(target, "xb").close()

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each part to its offset. Idempotent on task retry; fails if the executor lacks the mount."""
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(target, "r+b") as output:
                    output.seek(part["start"])
                    while chunk := source.read(_CHUNK_BYTES):
                        output.write(chunk)
            yield batch

    copy_plan = [
        {"path": fs.mounted_path(part.path), "start": offset}
        for part, offset in zip(parts, offsets)
    ]
    plan_df = spark.createDataFrame(pa.Table.from_pylist(copy_plan))
    plan_df.mapInArrow(copy_parts, plan_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return output_path
