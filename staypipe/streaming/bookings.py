"""Streaming jobs for booking deliveries. Each ``*_table`` function opens the output table in a job's folder."""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.functions.dates import epoch_micros
from staypipe.functions.stays import is_valid_gap, stay_band, stay_duration
from staypipe.operators.bookings import with_check_in
from staypipe.operators.upsert import latest_delivery, split_by_key_completeness
from staypipe.schemas import BOOKING_CHANGES, BOOKING_KEY
from staypipe.sources.table import KeyedTable, Table
from staypipe.streaming.batches import StreamJob, write_batches_idempotently
from staypipe.streaming.state import key_group, summary_changes

# Booking ids differing only in this many low bits share a state key. Ids grow over time, so a batch touches few keys.
_ID_BITS_PER_KEY = 8


def open_warehouse_table(
    spark: SparkSession, folder: str, bookings: DataFrame | None = None
) -> Table:
    """Open the booking warehouse table. Seed rows from ``bookings`` have a null ``arrived_at``."""
    seed = (
        None
        if bookings is None
        else bookings.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))
    )
    keep_latest = partial(latest_delivery, keys=BOOKING_KEY, delivery="arrived_at")
    return Table(
        spark,
        f"{folder}/warehouse",
        BOOKING_CHANGES,
        seed=seed,
        combine=keep_latest,
        compact_after=24,
    )


def upsert_deliveries(
    changes: DataFrame, folder: str, bookings: DataFrame | None = None
) -> StreamJob:
    """Upsert deliveries as they arrive, keeping the rows from the latest delivery for each key.

    Precedence is based on each row's arrival time, so a delivery may span batches or be processed out of order.
    Rows with a null key are quarantined. The warehouse is seeded with ``bookings``.
    """
    table = open_warehouse_table(changes.sparkSession, folder, bookings)
    quarantine = Table(changes.sparkSession, f"{folder}/quarantine", BOOKING_CHANGES)

    def write_batch(batch: DataFrame, label: str) -> None:
        valid_rows, null_key_rows = split_by_key_completeness(batch)
        quarantine.append(null_key_rows, label)
        table.append(valid_rows, label)

    return StreamJob(
        write_batches_idempotently(changes, folder, table, write_batch, "append"),
        table,
        quarantine,
    )


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    counts = moves.groupBy("hotel_id", "customer_preference").agg(
        F.sum("booking_count").alias("booking_count")
    )
    return counts.filter(F.col("booking_count") != 0)


def open_preference_table(spark: SparkSession, folder: str) -> Table:
    schema = "hotel_id bigint, customer_preference string, booking_count bigint"
    return Table(
        spark,
        f"{folder}/preferences",
        schema,
        combine=_sum_count_deltas,
        compact_after=24,
    )


def _nulls_first_sort_keys(
    value: Column, name: str, fill_value: int | str
) -> list[Column]:
    """Return two non-null columns that together sort like ``value``, with nulls first."""
    return [
        value.isNotNull().alias(f"has_{name}"),
        F.coalesce(value, F.lit(fill_value)).alias(name),
    ]


def _keep_last_per_id(versions: list[tuple]) -> list[tuple]:
    return list({version[0]: version for version in versions}.values())


def track_preferences(changes: DataFrame, folder: str) -> StreamJob:
    """Maintain booking counts per hotel and stay band, based on each booking's latest version.

    The state stores the group each booking is counted in. A newer version increments its own group's count and
    decrements the previous version's. Each batch writes only these deltas.
    """
    table = open_preference_table(changes.sparkSession, folder)
    changes_with_id = changes.filter("id IS NOT NULL")
    versions = changes_with_id.withColumn("stay_duration", stay_duration()).select(
        F.shiftright("id", _ID_BITS_PER_KEY).alias("id_range"),
        "id",
        *_nulls_first_sort_keys(epoch_micros("date_time"), "date_time", 0),
        *_nulls_first_sort_keys(epoch_micros("arrived_at"), "arrived_at", 0),
        *_nulls_first_sort_keys(F.col("hotel_id"), "hotel", 0),
        *_nulls_first_sort_keys(F.col("srch_ci"), "srch_ci", ""),
        *_nulls_first_sort_keys(F.col("srch_co"), "srch_co", ""),
        stay_band().alias("customer_preference"),
    )
    deltas = summary_changes(versions, ["id_range"], _keep_last_per_id).selectExpr(
        "if(has_hotel, hotel, NULL) AS hotel_id",
        "customer_preference",
        "step AS booking_count",
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(_sum_count_deltas(batch), label)

    return StreamJob(
        write_batches_idempotently(deltas, folder, table, write_batch), table
    )


def open_idle_days_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "hotel_id bigint, check_in date, booking_count bigint, idle_days int, is_valid boolean"
    return KeyedTable(
        spark, f"{folder}/idle_days", schema, keys=["hotel_id", "check_in"]
    )


def _summarise_days_with_gaps(entries: list[tuple]) -> list[tuple]:
    """Aggregate sorted entries into one (hotel_id, day, booking_count, idle_days) tuple per hotel and day."""
    booking_counts = defaultdict(int)
    for hotel_id, day, count, _ in entries:
        booking_counts[hotel_id, day] += count
    summaries, previous_day = [], {}
    for (hotel_id, day), count in booking_counts.items():
        summaries.append((hotel_id, day, count, day - previous_day.get(hotel_id, day)))
        previous_day[hotel_id] = day
    return summaries


def track_idle_days(bookings: DataFrame, folder: str) -> StreamJob:
    """Maintain the booking count and preceding idle days for each hotel and check-in date.

    The state is keyed by hotel group and holds one entry per hotel and date, which bounds its size. Each batch
    writes the dates that received bookings and those whose gap changed because of a new date.
    """
    table = open_idle_days_table(bookings.sparkSession, folder)
    check_ins = with_check_in(bookings)
    entries = check_ins.selectExpr(
        "hotel_id",
        "unix_date(check_in) AS day",
        "1L AS booking_count",
        "0 AS idle_days",
    )
    grouped = entries.dropna().select(
        key_group(bookings.sparkSession, folder, "hotel_id").alias("hotel_group"), "*"
    )
    changed = summary_changes(
        grouped, ["hotel_group"], _summarise_days_with_gaps
    ).filter("step > 0")
    idle_days = changed.withColumns(
        {"check_in": F.date_from_unix_date("day"), "is_valid": is_valid_gap()}
    )
    return StreamJob(write_batches_idempotently(idle_days, folder, table), table)
