"""Distributed ZIP writer for any file system that Spark can write to.

Tasks deflate their lines into members of a bounded size. Using only the members' sizes and checksums, one task
per file then builds its headers and central directory, in the ZIP64 layout of the public ZIP format specification.

Every ZIP record starts with the bytes `PK`. Spark's text writer therefore produces a ZIP file when given `PK` as
its line separator and the rest of each record as a line; the trailing `PK` becomes the archive comment.
"""

import posixpath
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.skew import get_conf_bytes, estimate_input_bytes
from vitrine.parallel import run_concurrently, pickle_module_by_value
from vitrine.sinks.splice import can_splice, splice
from vitrine.storage import HadoopFileSystem, ScratchSpace

pickle_module_by_value(__name__)

# Uncompressed size at which a task rolls over to a new member.
MEMBER_BYTES = 128 << 20
# Where files can be concatenated, each task writes one scan partition's worth of bytes, up to about this limit.
PIECE_BYTES = 1 << 30

SIGNATURE = b"PK"

_ZIP64_VERSION, _DEFLATE = 45, 8
_ZIP64_SENTINEL = 0xFFFFFFFF
# 1980-01-01, the earliest ZIP date. A fixed date keeps the output reproducible.
_MEMBER_DATE = 0x21

# Takes each table's member names and returns the small descriptor files written at the start of the archive.
DescriptorBuilder = Callable[[dict[str, list[str]]], dict[str, bytes]]


class Member(NamedTuple):
    """A ZIP member. `content` is the deflated bytes, or the `id` of the row that contains them."""

    name: str
    checksum: int
    size: int
    packed: int
    content: bytes | int


def member_from_bytes(name: str, content: bytes) -> Member:
    deflated = zlib.compress(content, wbits=-15)
    return Member(name, zlib.crc32(content), len(content), len(deflated), deflated)


def deflate_lines(lines_df: DataFrame, header: bytes) -> DataFrame:
    """Compress the binary `line`s into members that each start with the header. Expects one `volume` per partition."""
    rollover_bytes = MEMBER_BYTES

    def deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in filter(len, batches):
            deflater = zlib.compressobj(wbits=-15)
            checksum = zlib.crc32(header)
            size = len(header)
            chunks = [deflater.compress(header)]
            for batch in chain([first_batch], batches):
                text = b"".join(batch["line"].to_numpy(zero_copy_only=False))
                chunks.append(deflater.compress(text))
                checksum = zlib.crc32(text, checksum)
                size = size + len(text)
                if size >= rollover_bytes:
                    break
            deflated = b"".join([*chunks, deflater.flush()])
            metadata = {
                "volume": first_batch["volume"][0].as_py(),
                "checksum": checksum,
                "size": size,
                "packed": len(deflated),
            }
            yield pa.RecordBatch.from_pylist([metadata | {"deflated": deflated}])

    return lines_df.mapInArrow(
        deflate, "volume long, checksum long, size long, packed long, deflated binary"
    )


def write_zips(
    members_df: DataFrame,
    build_descriptors: DescriptorBuilder,
    num_volumes: int,
    folder: str,
) -> dict[int, str]:
    """Write one ZIP file per non-empty volume into a new folder, and return the paths by volume.

    `members_df` is the output of `deflate_lines` plus a `table` name column. If the storage supports concatenation,
    tasks write the parts of a file in parallel. Otherwise one task streams the whole file, one member at a time.
    The output is byte-identical either way.
    """
    spark = members_df.sparkSession
    with ScratchSpace(spark, "members") as scratch:
        members_df = scratch.save(
            members_df.withColumn("id", F.monotonically_increasing_id())
        )
        part_bytes = min(
            get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"), PIECE_BYTES
        )
        parts_per_volume = (
            estimate_input_bytes(members_df) // (num_volumes * part_bytes) + 1
            if can_splice(spark, folder)
            else 1
        )

        def plan_layout(metadata: pa.Table) -> pa.Table:
            first_task = metadata["volume"][0].as_py() * parts_per_volume
            part_indices, framing, ids = zip(
                *_iter_zip_records(
                    _order_members(metadata, build_descriptors), parts_per_volume
                )
            )
            positions = {
                "task": [first_task + index for index in part_indices],
                "place": list(range(len(ids))),
            }
            return pa.table(
                positions
                | {"framing": pa.array(framing), "id": pa.array(ids, pa.int64())}
            )

        metadata_by_volume = members_df.drop("deflated").groupBy("volume")
        layout_df = scratch.save(
            metadata_by_volume.applyInArrow(
                plan_layout, "task long, place long, framing binary, id long"
            )
        )
        # There is one short header per member. Broadcast the headers so the member data is shuffled only once.
        framed_df = members_df.select("id", "deflated").join(
            F.broadcast(layout_df), "id"
        )
        records_df = framed_df.unionByName(
            layout_df.filter("id IS NULL"), allowMissingColumns=True
        )
        lines_df = records_df.repartitionById(
            num_volumes * parts_per_volume, F.col("task").cast("int")
        ).sortWithinPartitions("place")
        line = F.concat("framing", F.coalesce("deflated", F.lit(b""))).cast("string")
        lines_df.select(line).write.text(
            folder, compression="none", lineSep=SIGNATURE.decode()
        )

    parts_by_volume = defaultdict(list)
    for part in HadoopFileSystem(spark).part_files(folder):
        if part.size:
            parts_by_volume[
                int(posixpath.basename(part.path).split("-")[1]) // parts_per_volume
            ].append(part)
    return dict(
        zip(
            parts_by_volume,
            run_concurrently(
                spark,
                [partial(splice, spark, parts) for parts in parts_by_volume.values()],
            ),
        )
    )


def _order_members(
    metadata: pa.Table, build_descriptors: DescriptorBuilder
) -> list[Member]:
    """Return an archive's members in order: descriptors, then each table as `NAME.txt`, `NAME-2.txt` and so on."""
    data_members = []
    names_by_table = defaultdict(list)
    for row in metadata.sort_by("id").to_pylist():
        names = names_by_table[row["table"]]
        names.append(
            f"{row['table']}-{len(names) + 1}.txt" if names else f"{row['table']}.txt"
        )
        data_members.append(
            Member(names[-1], row["checksum"], row["size"], row["packed"], row["id"])
        )
    return [
        *(
            member_from_bytes(*descriptor)
            for descriptor in build_descriptors(names_by_table).items()
        ),
        *data_members,
    ]


def _iter_zip_records(
    members: list[Member], num_parts: int
) -> Iterator[tuple[int, bytes, int | None]]:
    """Yield each record's part index, framing bytes and content id.

    All records but the first get their `PK` signature from the preceding line separator.
    """
    bytes_seen = 0
    total_bytes = sum(member.packed for member in members)
    for member in members:
        header = pack_local_header(member).removeprefix(
            SIGNATURE if bytes_seen else b""
        )
        part_index = bytes_seen * num_parts // total_bytes
        if isinstance(member.content, bytes):
            yield part_index, header + member.content, None
        else:
            yield part_index, header, member.content
        bytes_seen += member.packed
    yield part_index, pack_central_directory(members).removeprefix(
        SIGNATURE
    ).removesuffix(SIGNATURE), None


def _pack_common_header_fields(member: Member) -> bytes:
    fields = member.checksum, member.packed, member.size, len(member.name)
    return struct.pack("<5H3IH", _ZIP64_VERSION, 0, _DEFLATE, 0, _MEMBER_DATE, *fields)


def pack_local_header(member: Member) -> bytes:
    return (
        b"PK\x03\x04"
        + _pack_common_header_fields(member)
        + struct.pack("<H", 0)
        + member.name.encode("ascii")
    )


def pack_central_directory(members: Sequence[Member]) -> bytes:
    """Pack the central directory and end records that follow the last member of a ZIP file."""
    entries, offset = [], 0
    for member in members:
        zip64_extra = (
            struct.pack("<HHQ", 1, 8, offset) if offset >= _ZIP64_SENTINEL else b""
        )
        trailing_fields = struct.pack(
            "<4H2I", len(zip64_extra), 0, 0, 0, 0, min(offset, _ZIP64_SENTINEL)
        )
        version = struct.pack("<H", _ZIP64_VERSION)
        entries.append(
            b"PK\x01\x02"
            + version
            + _pack_common_header_fields(member)
            + trailing_fields
            + member.name.encode("ascii")
            + zip64_extra
        )
        offset += len(pack_local_header(member)) + member.packed
    directory = b"".join(entries)
    return directory + _pack_end_records(len(entries), len(directory), offset)


def _pack_end_records(count: int, size: int, offset: int) -> bytes:
    """Pack the end records for a central directory of `count` entries and `size` bytes starting at `offset`."""
    capped_count = min(count, 0xFFFF)
    end_record = (
        b"PK\x05\x06"
        + struct.pack(
            "<4H2IH",
            0,
            0,
            capped_count,
            capped_count,
            size,
            min(offset, _ZIP64_SENTINEL),
            2,
        )
        + SIGNATURE
    )
    if count < 0xFFFF and offset < _ZIP64_SENTINEL:
        return end_record
    zip64_fields = struct.pack(
        "<Q2H2I4Q", 44, _ZIP64_VERSION, _ZIP64_VERSION, 0, 0, count, count, size, offset
    )
    return (
        b"PK\x06\x06"
        + zip64_fields
        + b"PK\x06\x07"
        + struct.pack("<IQI", 0, offset + size, 1)
        + end_record
    )
