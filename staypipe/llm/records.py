"""Stream partitions through a Python generator of dicts, for work that cannot be vectorised."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staypipe.llm.batches import MIB, prepare_workers

Record = dict[str, Any]

_CONVERSION_BATCH_ROWS = 256
_BATCH_BYTES = 4 * MIB


def _estimate_size(value: Any) -> int:
    if isinstance(value, list):
        return sum(map(_estimate_size, value))
    return 64 + (len(value) if isinstance(value, str | bytes) else 0)


def _batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for offset in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from batch.slice(offset, _CONVERSION_BATCH_ROWS).to_pylist()


def _records_to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += sum(map(_estimate_size, record.values()))
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. Missing output fields become null, and fields not in ``schema`` are dropped."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _records_to_batches(
            func(_batches_to_records(batches)), arrow_schema
        ),
        schema,
    )
