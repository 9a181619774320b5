"""Binary file I/O from within Spark tasks, on any filesystem that Arrow supports (local, S3, GCS, HDFS)."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from staypipe.filesystem import FileSystem
from staypipe.llm.batches import MIB
from staypipe.llm.records import Record

# Reading through a gap of this size is cheaper than an extra object store request.
MAX_GAP_BYTES = 256 * 2**10
MAX_READ_BYTES = 8 * MIB


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, which must not already exist, and return its fully qualified path for use in tasks."""
    filesystem = FileSystem(spark, path)
    filesystem.create_folder(path)
    return filesystem.qualified(path)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve_path(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    filesystem, file_path = _resolve_path(path)
    folder, _, file_name = file_path.rpartition("/")
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=MIB
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def coalesce_ranges(
    ranges: Iterable[Record],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[Record]]:
    """Group sorted (offset, length) ranges so that each group fits in one read of at most ``max_read`` bytes.

    A single range longer than ``max_read`` forms its own group.
    """
    group, previous_end = [], 0
    for byte_range in ranges:
        range_end = byte_range["offset"] + byte_range["length"]
        if group and (
            byte_range["offset"] - previous_end > max_gap
            or range_end - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
        previous_end = range_end
    if group:
        yield group


def read_ranges(
    folder: str, ranges: Iterable[Record]
) -> Iterator[tuple[Record, bytes]]:
    """Yield each (file, offset, length) range with its bytes, coalescing nearby reads. Ranges must be sorted."""
    for file_name, file_ranges in groupby(ranges, itemgetter("file")):
        with open_file(f"{folder}/{file_name}") as source:
            for group in coalesce_ranges(file_ranges):
                start, end = group[0]["offset"], max(
                    span["offset"] + span["length"] for span in group
                )
                data = source.read_at(end - start, start)
                if len(data) < end - start:
                    raise OSError(f"{folder}/{file_name} ends before byte {end}")
                for span in group:
                    yield span, data[
                        span["offset"] - start : span["offset"] - start + span["length"]
                    ]
