"""Scans in which each task reads exactly one file or file split, on any Hadoop file system."""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.operators.skew import get_conf_bytes, estimate_input_bytes
from vitrine.parallel import pickle_module_by_value
from vitrine.session import side_session
from vitrine.storage import literal_path

pickle_module_by_value(__name__)

# The index of a row within its task, and therefore within its file or split.
TASK_ROW_INDEX_EXPR = "monotonically_increasing_id() % shiftleft(1L, 33)"

# Raised when a platform overrides the settings below, which would make record numbers incorrect.
SCAN_CONFIG_ERROR_MESSAGE = "Reading delimited files needs a session in which the spark.sql.files settings can be changed"

_UNSPLIT_BYTES = 1 << 44
# A Python worker with unread input cannot be reused, and replacing it is slower than draining this many batches.
_MAX_DRAIN_BATCHES = 8

# Takes a file's URI, as given by `_metadata.file_path`, and an iterator of its byte chunks.
FileReader = Callable[[str, Iterator[bytes]], Iterable[pa.RecordBatch]]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, non-hidden files that Spark lists for a file path, directory or glob."""
    try:
        input_files = spark.read.text(path)._jdf.inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"Source not found: {path}") from None
    # Fetch the whole list in one Py4J call. The URIs are percent-encoded, so they contain no line breaks.
    joined_uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n\n", input_files
    )
    return sorted(map(plain_path, filter(None, joined_uris.split("\n"))))


def plain_path(address: str) -> str:
    return unquote(re.sub(r"\A(\w+):///", r"\1:/", address))


def create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Create a separate session whose scans read exactly one whole file per task."""
    return _create_scan_session(spark, _UNSPLIT_BYTES)


def create_split_file_session(
    spark: SparkSession, files: Iterable[str]
) -> SparkSession:
    """Create a separate session that pins Spark's usual split size for these files across scans, with one task per split."""
    bytes_per_core = (
        estimate_input_bytes(spark.read.text(list(map(literal_path, files))))
        // spark.sparkContext.defaultParallelism
    )
    open_cost_bytes, max_partition_bytes = (
        get_conf_bytes(spark, f"spark.sql.files.{name}")
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    return _create_scan_session(
        spark, min(max_partition_bytes, bytes_per_core + open_cost_bytes)
    )


def _create_scan_session(spark: SparkSession, split_bytes: int) -> SparkSession:
    scan_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    return side_session(
        spark,
        {f"spark.sql.files.{name}": str(value) for name, value in scan_conf.items()},
    )


def map_files(
    spark: SparkSession,
    files: Iterable[str],
    read_file: FileReader,
    schema: StructType | str,
) -> DataFrame:
    """Stream each file through `read_file`, stopping the scan if it returns early.

    `spark` must be a session from `create_whole_file_session`.
    """
    lines_df = spark.read.text(list(map(literal_path, files)), lineSep="\n")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            file_uri = first_batch["address"][0].as_py()
            file_size = first_batch["size"][0].as_py()
            yield from read_file(
                file_uri,
                _iter_file_bytes(
                    chain([first_batch], batches), file_size, first_batch["file"][0]
                ),
            )
            deque(islice(batches, _MAX_DRAIN_BATCHES), maxlen=0)

    metadata_exprs = (
        f"IF({TASK_ROW_INDEX_EXPR} = 0, _metadata.file_path, NULL) AS address",
        "_metadata.file_size AS size",
    )
    path_hash_expr = "IF(_metadata.file_block_length = _metadata.file_size, xxhash64(_metadata.file_path), NULL) AS file"
    return lines_df.selectExpr(
        "binary(value) AS line", *metadata_exprs, path_hash_expr
    ).mapInArrow(process_partition, schema)


def _iter_file_bytes(
    batches: Iterable[pa.RecordBatch], remaining_bytes: int, path_hash: pa.Scalar
) -> Iterator[bytes]:
    """Yield a file's bytes by rejoining its lines. A trailing line feed can only be detected from the file size."""
    for batch_index, batch in enumerate(batches):
        if not pc.all(pc.equal(batch["file"], path_hash), skip_nulls=False).as_py():
            raise RuntimeError(SCAN_CONFIG_ERROR_MESSAGE)
        lines = pa.ListArray.from_arrays(
            [0, len(batch)], batch["line"].cast(pa.binary())
        )
        chunk = (b"\n" if batch_index else b"") + pc.binary_join(lines, b"\n")[
            0
        ].as_py()
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes > 0:
        yield b"\n"
