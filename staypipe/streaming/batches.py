"""Shared streaming utilities: exactly-once micro-batch writes and deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staypipe.sources.table import Table


class StreamJob(NamedTuple):
    """A configured stream writer, its output table and an optional quarantine table for invalid rows.

    ``start_bytes`` is the size of the job's seed tables, for jobs in which each batch may have to process them.
    """

    writer: DataStreamWriter
    table: Table
    quarantine: Table | None = None
    start_bytes: int = 0


def write_batches_idempotently(
    rows: DataFrame,
    folder: str,
    table: Table,
    write_batch: Callable[[DataFrame, str], object] | None = None,
    mode: str = "update",
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``table``, or passes it to ``write_batch(batch, label)``.

    On restart, Spark replays the in-progress batch. Its label is unchanged, so writes that were already
    committed are skipped. ``write_batch`` must pass the label to every write and write to ``table`` last.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint gets a new query id, so a fresh start is not mistaken for a replay.
        query_id = (
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or folder
        )
        label = f"batch {batch_id} of {query_id}"
        if table.has(label):
            # Stateful operators commit their state only when the batch has been computed.
            batch.write.format("noop").mode("append").save()
        else:
            (write_batch or table.append)(batch, label)

    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_batch)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped = rows.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*rows.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
