"""Streaming jobs for the weather topic. Each ``*_table`` function opens the output table in a job's folder."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    hour_start,
    parse_iso_date,
)
from staypipe.functions.geo import AREA_LENGTH, geohash, is_valid_coordinate
from staypipe.functions.numbers import sum_or_zero
from staypipe.operators.hotel_weather import located_hotels, filter_to_hotel_areas
from staypipe.operators.matching import match_weather
from staypipe.operators.upsert import get_max_row_per_key
from staypipe.operators.weather import (
    POINT_KEY,
    POINT_DAY_KEY,
    decode_weather,
    filter_usable_readings,
    with_geohash,
)
from staypipe.schemas import WEATHER
from staypipe.sources.table import KeyedTable, Table
from staypipe.streaming.batches import (
    StreamJob,
    cached,
    write_batches_idempotently,
    deduplicate_stream,
)
from staypipe.streaming.state import summary_changes


def readings_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/readings",
        StructType(list(WEATHER)).add("geohash_weather", "string"),
    )


def ingest_readings(messages: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated readings, dropping redeliveries no matter how late they arrive.

    Each malformed message is quarantined once, with its id and body.
    """
    table = readings_table(messages.sparkSession, folder)
    quarantine = Table(
        messages.sparkSession, f"{folder}/quarantine", "message_id bigint, body binary"
    )
    quarantine_columns = [
        F.when(F.col("malformed"), F.col(name)).alias(name)
        for name in ("message_id", "body")
    ]
    new_rows = deduplicate_stream(
        decode_weather(messages).select(*WEATHER.names, *quarantine_columns)
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            quarantine.append(batch.filter(F.col("message_id").isNotNull()), label)
            table.append(
                with_geohash(batch.filter(F.col("message_id").isNull())), label
            )

    return StreamJob(
        write_batches_idempotently(new_rows, folder, table, write_batch),
        table,
        quarantine,
    )


def latest_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "lat double, lng double, reading_date date, avg_tmpr_c double, message_id bigint, enqueued_time timestamp_ntz"
    return KeyedTable(spark, f"{folder}/latest", schema, keys=POINT_KEY)


def track_latest(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain each point's temperature for its latest date, applying corrections and ignoring older dates."""
    table = latest_table(messages.sparkSession, folder)
    order_columns = ["reading_date", "enqueued_time", "message_id", "avg_tmpr_c"]
    latest = get_max_row_per_key(
        filter_usable_readings(decode_weather(messages)), POINT_KEY, order_columns
    )
    return StreamJob(write_batches_idempotently(latest, folder, table), table)


def _aggregate_cell_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("cell", "reading_date").agg(
        F.sum("readings").alias("readings"),
        F.sum("warm_readings").alias("warm_readings"),
        F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"),
        (F.sum(F.col("mean_c") * F.col("readings")) / F.sum("readings")).alias(
            "mean_c"
        ),
    )


def cell_days_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "cell string, reading_date date, readings bigint, warm_readings bigint, "
        "min_c double, max_c double, mean_c double"
    )
    return Table(
        spark,
        f"{folder}/cell_days",
        schema,
        combine=_aggregate_cell_days,
        compact_after=24,
    )


def track_cell_days(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain temperature statistics per area and reading date over deduplicated readings.

    Each batch writes partial aggregates of its new readings only, and the table merges them with the existing ones.
    """
    table = cell_days_table(messages.sparkSession, folder)
    temperature = F.col("avg_tmpr_c")
    new_readings = deduplicate_stream(
        filter_usable_readings(decode_weather(messages)).select(
            *POINT_DAY_KEY, temperature
        )
    )
    reading_stats = new_readings.select(
        geohash(*POINT_KEY, AREA_LENGTH).alias("cell"),
        "reading_date",
        F.lit(1).alias("readings"),
        (temperature > 0).cast("int").alias("warm_readings"),
        *(temperature.alias(name) for name in ("min_c", "max_c", "mean_c")),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(_aggregate_cell_days(batch), label)

    return StreamJob(
        write_batches_idempotently(reading_stats, folder, table, write_batch), table
    )


def matches_table(spark: SparkSession, folder: str) -> Table:
    schema = "message_id bigint, hotel_id bigint, precision int, wthr_date string, avg_tmpr_c double"
    return Table(spark, f"{folder}/matches", schema)


def match_hotels(messages: DataFrame, directory: DataFrame, folder: str) -> StreamJob:
    """Append one row per message and geolocated hotel in its area. ``directory`` should be materialized."""
    table = matches_table(messages.sparkSession, folder)
    in_hotel_areas = filter_to_hotel_areas(
        decode_weather(messages).filter(is_valid_coordinate(*POINT_KEY)), directory
    )
    readings = with_geohash(in_hotel_areas).select(
        "message_id", "wthr_date", "avg_tmpr_c", "geohash_weather"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            table.append(match_weather(located_hotels(directory), batch), label)

    return StreamJob(
        write_batches_idempotently(readings, folder, table, write_batch, "append"),
        table,
    )


def health_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "partition_no int, hour_start timestamp_ntz, messages bigint, body_bytes bigint, "
        "malformed_messages bigint, late_messages bigint"
    )
    return KeyedTable(
        spark, f"{folder}/health", schema, keys=["partition_no", "hour_start"]
    )


def track_health(messages: DataFrame, folder: str, late_days: int = 2) -> StreamJob:
    """Maintain hourly counts of messages, bytes, malformed bodies and late readings per topic partition."""
    table = health_table(messages.sparkSession, folder)
    delay_days = F.datediff(
        F.col("enqueued_time").cast("date"), parse_iso_date("wthr_date")
    )
    hourly_metrics = (
        decode_weather(messages)
        .groupBy("partition_no", hour_start("enqueued_time").alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            sum_or_zero(F.octet_length("body")).alias("body_bytes"),
            F.count_if("malformed").alias("malformed_messages"),
            F.count_if(delay_days >= late_days).alias("late_messages"),
        )
    )
    return StreamJob(write_batches_idempotently(hourly_metrics, folder, table), table)


def _net_session_deltas(movements: DataFrame) -> DataFrame:
    totals = movements.groupBy(*POINT_KEY, "first_seen", "last_seen").agg(
        F.sum("messages").alias("messages")
    )
    return totals.filter("messages > 0")


def sessions_table(spark: SparkSession, folder: str) -> Table:
    schema = "lat double, lng double, first_seen timestamp_ntz, last_seen timestamp_ntz, messages bigint"
    return Table(
        spark,
        f"{folder}/sessions",
        schema,
        combine=_net_session_deltas,
        compact_after=24,
    )


def _merge_spans(longest_silence: int, spans: list[tuple]) -> list[tuple]:
    """Merge sorted (start, end, message count) spans separated by gaps of at most ``longest_silence``."""
    sessions = []
    for start, end, count in spans:
        if sessions and start - sessions[-1][1] <= longest_silence:
            start, previous_end, previous_count = sessions.pop()
            end = max(end, previous_end)
            count = count + previous_count
        sessions.append((start, end, count))
    return sessions


def track_sessions(
    messages: DataFrame, folder: str, max_silence: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Sessionize each point's messages, starting a new session after a gap longer than ``max_silence``.

    Spark's session windows either drop late messages or emit all sessions in every batch. This job keeps each
    point's sessions in state, so a late message can merge two of them. Each batch writes its new sessions and
    retracts the superseded ones with a negative count.
    """
    table = sessions_table(messages.sparkSession, folder)
    micros = epoch_micros("enqueued_time")
    # Adding zero normalizes -0.0 to 0.0, so both map to the same key.
    key_columns = ((F.col(name) + 0.0).alias(name) for name in POINT_KEY)
    valid_rows = decode_weather(messages).filter(
        is_valid_coordinate(*POINT_KEY) & micros.isNotNull()
    )
    spans = valid_rows.select(
        *key_columns,
        micros.alias("first"),
        micros.alias("last"),
        F.expr("1L AS messages"),
    )
    merge_sessions = partial(_merge_spans, max_silence // timedelta(microseconds=1))
    deltas = summary_changes(spans, POINT_KEY, merge_sessions).select(
        *POINT_KEY,
        from_epoch_micros(F.col("first")).alias("first_seen"),
        from_epoch_micros(F.col("last")).alias("last_seen"),
        F.expr("step * messages AS messages"),
    )
    return StreamJob(write_batches_idempotently(deltas, folder, table), table)
