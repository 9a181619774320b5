"""Replay stored tables through a streaming job to test it or preview its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.filesystem import FileSystem
from staypipe.functions.dates import epoch_seconds
from staypipe.operators.skew import estimate_size_bytes, repartition_small_scan
from staypipe.scratch import create_scratch_folder, write_parquet
from staypipe.session import shuffle_partitions, temporary_settings
from staypipe.sources.files import stream_records
from staypipe.streaming.batches import StreamJob

_INPUT_BYTES_PER_PARTITION = 16 * 2**20


class StreamReplay:
    """Replays tables through a job as ``batches`` input batches, restarting the job after the first.

    Rows are written unchanged to staging files, which are then moved into the stream's source folder.
    """

    def __init__(self, spark: SparkSession, batches: int = 3):
        self.spark = spark
        self.batches = batches
        self.folder = create_scratch_folder(spark, "replay")
        self._files = FileSystem(spark, self.folder)
        self._source_bytes: dict[str, int] = {}

    def stream(self, name: str, df: DataFrame, time_column: str) -> DataFrame:
        """Stream ``df`` in batches ordered by ``time_column``. Equal timestamps share a batch; nulls come first."""
        source_path = f"{self.folder}/sources/{name}"
        self._source_bytes[source_path] = estimate_size_bytes(df)
        seconds = epoch_seconds(time_column)
        quantiles = [index / self.batches for index in range(1, self.batches)]
        boundaries = (
            df.agg(F.percentile_approx(seconds, quantiles, 100)).first()[0] or []
        )
        batch_index = sum(
            (F.when(seconds > boundary, 1).otherwise(0) for boundary in boundaries),
            F.lit(0),
        )
        write_parquet(
            repartition_small_scan(df).withColumn("batch", batch_index),
            f"{source_path}/waiting",
            ["batch"],
        )
        self._files.create_folder(f"{source_path}/arrived")
        return stream_records(self.spark, f"{source_path}/arrived", df.schema)

    def run(self, job: StreamJob) -> DataFrame:
        """Run ``job`` over all batches and return the contents of its output table."""
        self.feed(job, [0])
        self.feed(job, range(1, self.batches))
        return job.table.read()

    def feed(self, job: StreamJob, batches: Sequence[int]) -> None:
        """Start ``job`` from its checkpoint, process the given batches one at a time, and stop it."""
        self._deliver(batches[0])
        with temporary_settings(self.spark, self._settings(job)):
            query = job.writer.start()
            try:
                query.processAllAvailable()
                for batch_index in batches[1:]:
                    self._deliver(batch_index)
                    query.processAllAvailable()
            finally:
                query.stop()

    def _deliver(self, batch_index: int) -> None:
        for source_path in self._source_bytes:
            if self._files.exists(f"{source_path}/waiting/batch={batch_index}"):
                self._files.move(
                    f"{source_path}/waiting/batch={batch_index}",
                    f"{source_path}/arrived/{batch_index}",
                )

    def _settings(self, job: StreamJob) -> dict[str, str]:
        """Return Spark settings that scale the shuffle partition count to the size of the input and seed tables.

        Spark never coalesces state store partitions, and each writes files in every batch, even when empty.
        Checksums are disabled because the checkpoint is short-lived.
        """
        size_based_count = (
            sum(self._source_bytes.values()) + job.start_bytes
        ) // _INPUT_BYTES_PER_PARTITION
        partitions = min(
            max(size_based_count, self.spark.sparkContext.defaultParallelism),
            shuffle_partitions(self.spark),
        )
        return {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
