"""Weather queries: topic publishing and ingestion, the daily store, and aggregates by geohash cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.jobs.weather import (
    daily_store,
    ingest_weather,
    load_daily_store,
    publish_weather,
    refresh_daily_store,
)
from staypipe.operators import weather
from staypipe.operators.sampling import sample_rows
from staypipe.schemas import WEATHER
from staypipe.scratch import create_scratch_folder
from staypipe.sources.control import ControlTable
from staypipe.sources.dataset import WEATHER_SOURCE, Dataset
from staypipe.sources.table import DailyTable, Table
from staypipe.sources.topic import FolderTopic


def _create_seeded_topic(data: Dataset) -> FolderTopic:
    return FolderTopic(
        data.spark,
        create_scratch_folder(data.spark, "topic"),
        retained=data.weather_messages,
    )


def _load_daily_store(data: Dataset) -> DailyTable:
    folder = create_scratch_folder(data.spark, "daily-weather")
    store = daily_store(data.spark, f"{folder}/store")
    load_daily_store(data.weather, store, Table(data.spark, f"{folder}/quarantine"))
    return store


def weather_topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to an empty topic, then read it back, decode it and add a geohash."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_weather(Dataset(spark, data_dir).weather, topic)
    readings_df, _ = ingest_weather(topic)
    return readings_df.select(
        F.col("body").cast("string"), *WEATHER.names, "geohash_weather"
    )


def weather_sample_publish(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Publish a reproducible random sample of the archive to an empty topic and return the message bodies."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_weather(
        sample_rows(Dataset(spark, data_dir).weather, fraction, seed), topic
    )
    return topic.read().select(F.col("body").cast("string"))


def weather_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and geohash every message retained in the topic. Malformed messages are flagged."""
    readings_df, _ = ingest_weather(_create_seeded_topic(Dataset(spark, data_dir)))
    return readings_df.select(
        "message_id", *WEATHER.names, "geohash_weather", "malformed"
    )


def weather_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the archive by day to find missing, extra and redelivered readings."""
    data = Dataset(spark, data_dir)
    return weather.reconcile_topic(
        data.weather, weather.decode_weather(data.weather_messages)
    )


def weather_daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the date-partitioned daily store and return one temperature per point and day."""
    return _load_daily_store(Dataset(spark, data_dir)).read().drop("message_id")


def weather_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and corrected readings into the daily store and return its contents."""
    data = Dataset(spark, data_dir)
    store = _load_daily_store(data)
    control = ControlTable(
        spark, create_scratch_folder(spark, "control"), seed=data.load_control
    )
    refresh_daily_store(_create_seeded_topic(data), store, control, WEATHER_SOURCE)
    return store.read().select(*weather.POINT_DAY_KEY, "avg_tmpr_c", "message_id")


def weather_cell_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by month and geohash cell at precisions 3, 4 and 5."""
    return weather.aggregate_monthly_by_cell(
        weather.aggregate_daily_readings(Dataset(spark, data_dir).weather)
    )


def weather_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive above-zero days in each five-character geohash cell."""
    return weather.find_warm_spells(Dataset(spark, data_dir).weather)


def weather_reading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily readings that pass validation but look anomalous.

    Checks for Celsius/Fahrenheit mismatches, partition date mismatches and outliers within an area.
    """
    return weather.find_suspect_readings(Dataset(spark, data_dir).weather)
