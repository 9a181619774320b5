"""Queries that run the streaming jobs against a dataset.

Each query replays its input in three batches, stopping and restarting the job partway through, and returns
the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from staypipe.concurrency import run_concurrently
from staypipe.plans.hotels import materialize_directory
from staypipe.sources.dataset import Dataset
from staypipe.streaming import bookings, check_ins, warm_stays, weather
from staypipe.streaming.replay import StreamReplay


def _stream_messages(replay: StreamReplay, data_dir: str) -> DataFrame:
    return replay.stream(
        "messages", Dataset(replay.spark, data_dir).weather_messages, "enqueued_time"
    )


def _stream_changes(replay: StreamReplay, data_dir: str) -> DataFrame:
    return replay.stream(
        "changes", Dataset(replay.spark, data_dir).booking_changes, "arrived_at"
    )


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and geohash the topic's readings. Malformed messages are quarantined."""
    replay = StreamReplay(spark)
    return replay.run(
        weather.ingest_readings(_stream_messages(replay, data_dir), replay.folder)
    )


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature at each weather point."""
    replay = StreamReplay(spark)
    return replay.run(
        weather.track_latest(_stream_messages(replay, data_dir), replay.folder)
    )


def stream_cell_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per three-character geohash cell and reading date."""
    replay = StreamReplay(spark)
    return replay.run(
        weather.track_cell_days(_stream_messages(replay, data_dir), replay.folder)
    )


def stream_hotel_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weather message to the geolocated hotels in its geohash area."""
    data = Dataset(spark, data_dir)
    replay = StreamReplay(spark)
    messages_df, directory_df = run_concurrently(
        spark,
        lambda: _stream_messages(replay, data_dir),
        lambda: materialize_directory(data),
    )
    return replay.run(weather.match_hotels(messages_df, directory_df, replay.folder))


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, malformed messages and late readings per topic partition and hour."""
    replay = StreamReplay(spark)
    return replay.run(
        weather.track_health(_stream_messages(replay, data_dir), replay.folder)
    )


def stream_point_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the messages from each weather point. Gaps between sessions indicate outages."""
    replay = StreamReplay(spark)
    return replay.run(
        weather.track_sessions(_stream_messages(replay, data_dir), replay.folder)
    )


def stream_booking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of booking changes in arrival order and return the warehouse."""
    data = Dataset(spark, data_dir)
    replay = StreamReplay(spark)
    job = bookings.upsert_deliveries(
        _stream_changes(replay, data_dir), replay.folder, data.booking_warehouse
    )
    return replay.run(job).drop("arrived_at")


def stream_hotel_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per hotel and stay band, using each booking's latest version in the change stream."""
    replay = StreamReplay(spark)
    return replay.run(
        bookings.track_preferences(_stream_changes(replay, data_dir), replay.folder)
    )


def stream_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's check-in dates and idle days from bookings streamed in event-time order."""
    data = Dataset(spark, data_dir)
    replay = StreamReplay(spark)
    bookings_df = replay.stream(
        "bookings",
        data.bookings.select("hotel_id", "srch_ci", "date_time"),
        "date_time",
    )
    return replay.run(bookings.track_idle_days(bookings_df, replay.folder))


def stream_checkin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking change to the weather messages for its hotel's geohash area and its check-in date."""
    data = Dataset(spark, data_dir)
    replay = StreamReplay(spark)
    inputs = run_concurrently(
        spark,
        lambda: _stream_changes(replay, data_dir),
        lambda: _stream_messages(replay, data_dir),
        lambda: materialize_directory(data),
    )
    return replay.run(check_ins.start_check_in_join(*inputs, replay.folder))


def stream_lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warm check-ins per hotel, children flag and stay band, applying both streams on top of the warehouse."""
    data = Dataset(spark, data_dir)
    replay = StreamReplay(spark)
    inputs = run_concurrently(
        spark,
        lambda: _stream_changes(replay, data_dir),
        lambda: _stream_messages(replay, data_dir),
        lambda: materialize_directory(data),
    )
    job = warm_stays.track_warm_stays(
        *inputs, replay.folder, warehouse=data.booking_warehouse, archive=data.weather
    )
    return warm_stays.aggregate_report_days(replay.run(job))
