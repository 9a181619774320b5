"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staypipe.filesystem import FileSystem
from staypipe.session import is_single_process, temporary_settings

Materializer = Callable[[DataFrame], DataFrame]

# Without this, a finished step's shuffle files stay on the executors until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staypipe-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).create_temporary_folder(
        checkpoint_dir, f"staypipe-{purpose}"
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder. The ``_SUCCESS`` file is omitted because the caller tracks completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them back.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning in later steps and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for an operator's intermediate results, which are deleted on exit.

    The operator's output must not depend on those files, so pass it to the module-level ``materialize``
    inside the block.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    step_ids = itertools.count()
    with (
        FileSystem(spark, checkpoint_dir).temporary_folder(
            checkpoint_dir, "staypipe-work"
        ) as folder,
        temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS),
    ):
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{next(step_ids)}")


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from tuples. Uses Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: pa.array([row[index] for row in rows])
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
