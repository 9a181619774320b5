"""Helpers for running vectorised Python over a text column in size-bounded slices."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.shipping import ship_package

MIB = 2**20

# Intermediate arrays take roughly 20 times the memory of the input text.
_SLICE_BYTES = 3 * MIB // 2

# Fixed cost added per row, so that large batches of empty texts are split too.
_ROW_OVERHEAD_BYTES = 512

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def table_size(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the row count and the byte size of ``column``, including per-row overhead, for sizing tasks."""
    n_rows, text_bytes = df.agg(F.count("*"), F.sum(F.octet_length(column))).first()
    return n_rows, (text_bytes or 0) + n_rows * _ROW_OVERHEAD_BYTES


def task_count(spark: SparkSession, total: int, max_per_task: int) -> int:
    """Return a task count that respects ``max_per_task``, scaling up to one per core unless tasks get too small."""
    return max(
        1,
        math.ceil(total / max_per_task),
        min(spark.sparkContext.defaultParallelism, 16 * total // max_per_task),
    )


def flatten_texts(texts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and the ``len(texts) + 1`` byte offsets that delimit them."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return the slices of ``data`` between consecutive byte offsets as a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, pa.LargeBinaryArray]]:
    """Yield (start row, binary texts) slices of a few megabytes, never splitting a text. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    cumulative_bytes = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + _SLICE_BYTES, "right"
                )
            )
            - 1,
        )
        yield start, texts[start:end]
        start = end


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    With Spark's 64 MB default, each task buffers several times that amount in the JVM and in its Python worker.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def text_udf(
    spark: SparkSession,
    function: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``function`` to slices of a text column. Only that column is sent to Python."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield function(texts)
        # Python workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()
