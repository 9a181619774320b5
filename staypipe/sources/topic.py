"""Message topics. Both implementations accept text bodies and return (message_id, partition_no, enqueued_time, body)."""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.filesystem import FileSystem
from staypipe.functions.dates import (
    EPOCH,
    to_naive_utc,
    from_epoch_micros,
    timestamp_literal,
)
from staypipe.schemas import MESSAGES
from staypipe.scratch import small_frame, write_parquet
from staypipe.sources.files import stream_records

# A Kafka message id packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


class Topic(Protocol):
    def publish(self, bodies: DataFrame, label: str | None = None) -> None:
        """Publish the ``body`` of each row as one message."""

    def read(self, since: datetime | None = None) -> DataFrame:
        """Batch-read the messages enqueued at or after ``since``, or all messages if it is None."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""


def _filter_enqueued_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return (
        messages
        if since is None
        else messages.filter(F.col("enqueued_time") >= timestamp_literal(since))
    )


class FolderTopic:
    """A file-backed topic for deployments without a broker. Batch reads begin with the ``retained`` messages.

    Each publish writes to a staging folder and then moves it into the published folder, so it is atomic on file
    systems with atomic directory renames. Publishing with a label is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, retained: DataFrame | None = None
    ):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._retained = retained
        self._drafts = f"{path}/drafts"
        self._published = f"{path}/published"

    def publish(self, bodies: DataFrame, label: str | None = None) -> None:
        attempt_id = uuid.uuid4().hex
        target_path = f"{self._published}/{hashlib.sha256((label or attempt_id).encode()).hexdigest()[:32]}"
        if self._files.exists(target_path):
            return
        last_id = self.read().agg(F.max("message_id")).first()[0]
        messages = bodies.select(
            (
                F.monotonically_increasing_id()
                + (0 if last_id is None else last_id + 1)
            ).alias("message_id"),
            F.spark_partition_id().alias("partition_no"),
            timestamp_literal(datetime.now(UTC)).alias("enqueued_time"),
            F.col("body").cast("binary"),
        )
        write_parquet(messages, f"{self._drafts}/{attempt_id}")
        if not self._files.exists(self._published):
            self._files.create_folder(self._published)
        self._files.move(f"{self._drafts}/{attempt_id}", target_path)

    def read(self, since: datetime | None = None) -> DataFrame:
        messages = (
            small_frame(self._spark, [], MESSAGES)
            if self._retained is None
            else self._retained
        )
        if self._files.exists(self._published):
            published = self._spark.read.schema(MESSAGES).parquet(
                self._published, recursiveFileLookup=True
            )
            messages = messages.union(published)
        return _filter_enqueued_since(messages, since)

    def stream(self) -> DataFrame:
        return stream_records(self._spark, f"{self._published}/*", MESSAGES)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema. Ids are unique and increase within a partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("partition_no"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("enqueued_time"),
        F.col("value").alias("body"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on any Kafka-compatible broker. Requires the ``spark-sql-kafka`` package.

    ``settings`` holds extra connector options, such as ``kafka.sasl.jaas.config``. Kafka writes are
    at-least-once and labels are ignored, so a retried task may publish duplicates.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.settings,
        }

    def read_options(self, since: datetime | None = None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if since is not None and to_naive_utc(since) > EPOCH:
            millis = int((to_naive_utc(since) - EPOCH).total_seconds()) * 1000
            start_options = {
                "startingTimestamp": str(millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            **self.settings,
        }

    def publish(self, bodies: DataFrame, label: str | None = None) -> None:
        values = bodies.select(F.col("body").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()

    def read(self, since: datetime | None = None) -> DataFrame:
        records = (
            self.spark.read.format("kafka").options(**self.read_options(since)).load()
        )
        return _filter_enqueued_since(from_kafka_records(records), since)

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )
