"""File operations and scratch tables on any shared file system accessible to the Spark session."""

from __future__ import annotations

import io
import json
import re
import tempfile
import uuid
from contextlib import closing
from typing import NamedTuple, Self

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int


def _make_temp_path(path: str) -> str:
    """Return a unique hidden path in the same directory, for staging a file's new content."""
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}.{name}.{uuid.uuid4().hex}.draft"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class _RemoteFile(io.IOBase):
    """Seekable file-like wrapper around a Hadoop input stream, for reading small ranges of a large file."""

    def __init__(self, stream, size: int):
        self._stream = stream
        self._size = size
        self._position = 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Cannot seek before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._size - self._position, 0)
        if not (
            bytes_to_read := remaining_bytes if size < 0 else min(size, remaining_bytes)
        ):
            return b""
        self._stream.seek(self._position)
        self._position += bytes_to_read
        return bytes(self._stream.readNBytes(bytes_to_read))

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class HadoopFileSystem:
    """Minimal wrapper around the Hadoop FileSystem API that takes paths as strings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or None on HDFS and object stores."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def part_files(self, folder: str) -> list[FileInfo]:
        """List the part files in a Spark output directory, in partition order."""
        fs, hadoop_path = self._locate(folder)
        files = [
            FileInfo(entry.getPath().toString(), entry.getLen())
            for entry in fs.listStatus(hadoop_path)
        ]
        parts = [
            file for file in files if file.path.rpartition("/")[2].startswith("part-")
        ]
        # Sort by length first, because part numbers can exceed their zero-padded width.
        return sorted(parts, key=lambda part: (len(part.path), part.path))

    def matching(self, glob: str) -> list[str]:
        fs, hadoop_path = self._locate(glob)
        return sorted(
            entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or ()
        )

    def size(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def open(self, path: str) -> io.IOBase:
        fs, hadoop_path = self._locate(path)
        return _RemoteFile(fs.open(hadoop_path), fs.getFileStatus(hadoop_path).getLen())

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def write(self, path: str, content: bytes) -> None:
        """Create a file and any missing parent directories. Raises if the file already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"No such file: {path}")
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, content: dict) -> None:
        temp_path = _make_temp_path(path)
        self.write(temp_path, json.dumps(content, indent=2).encode())
        self._rename_over(temp_path, path)

    def can_concat(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concat(self, parts: list[str], target: str) -> None:
        """Concatenate files into a new file in the same directory, using the file system's block-level concat."""
        self.write(target, b"")
        fs, hadoop_path = self._locate(target)
        sources = self._gateway.new_array(self._path, len(parts))
        sources[:] = [self._path(part) for part in parts]
        fs.concat(hadoop_path, sources)

    def rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def _rename_over(self, temp_path: str, target: str) -> None:
        """Atomically rename a file over the target, so that readers never see a partial write."""
        (fs, hadoop_path), hadoop = self._locate(target), self._jvm.org.apache.hadoop.fs
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(f"Expected a file path, but {target} is a folder")
        renames = [(self._path(temp_path), hadoop_path)]
        if fs.rename(*renames[0]):
            return
        # On a local file system, an overwriting rename does not move the checksum file.
        if is_instance_of(self._gateway, fs, hadoop.ChecksumFileSystem):
            renames.append(tuple(map(fs.getChecksumFile, renames[0])))
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        for source, destination in renames:
            hadoop.FileUtil.rename(fs, source, destination, options)


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a digest that changes when any file in the directory tree is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(
        str(folder), recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A temporary directory for intermediate results, by default under `spark.checkpoint.dir`.

    Tables saved here truncate lineage, survive executor loss and give the optimizer accurate size statistics.
    The directory is deleted at the end of a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, label: str, parent_dir: str | None = None):
        self._spark = spark
        self.path = (
            f"{parent_dir or _get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        )
        self._system, self._own_folder = HadoopFileSystem(spark)._locate(self.path)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._own_folder, True)
        self.keep()

    def keep(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._system.cancelDeleteOnExit(self._own_folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back in this scratch space's session."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_apart(self, df: DataFrame, partition_column: str) -> list[DataFrame]:
        """Materialize a DataFrame partitioned by a column and return one DataFrame per value, without that column."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        reader = self._spark.read.schema(df.drop(partition_column).schema)
        df.write.partitionBy(partition_column).parquet(path)
        return [
            reader.parquet(f"{path}/{name}")
            for name in HadoopFileSystem(self._spark).names(path)
            if "=" in name
        ]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in scratch space that lasts until the application exits."""
    return ScratchSpace(df.sparkSession, label).save(df)


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return `output_folder` if given, otherwise the path of a new scratch directory."""
    return output_folder or ScratchSpace(spark, label).path
