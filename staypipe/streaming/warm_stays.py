"""A live report of bookings that check in on a warm day, maintained from the booking and weather streams.

The job stores each booking's latest version, booking counts by hotel and day, and each point's daily temperature.
The report is keyed by check-in day, and each batch recomputes only the days whose counts or temperatures it changed.
The tables are sorted by id or day, and filters on the batch's id range and days are pushed down to their scans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staypipe.concurrency import run_concurrently
from staypipe.operators.bookings import label_stays, with_check_in
from staypipe.operators.hotel_weather import (
    closest_weather,
    located_hotels,
    filter_to_hotel_areas,
)
from staypipe.operators.skew import estimate_size_bytes, lookup_join
from staypipe.operators.upsert import get_max_row_per_key, split_by_key_completeness
from staypipe.operators.weather import (
    aggregate_daily_readings,
    decode_weather,
    get_latest_readings,
    filter_usable_readings,
    with_geohash,
)
from staypipe.schemas import BOOKING_KEY
from staypipe.scratch import small_frame
from staypipe.sources.table import KeyedTable, Table
from staypipe.streaming.batches import StreamJob, cached, write_batches_idempotently

# The remaining booking columns would only break ties between versions that contribute identically to the counts.
_VERSION_ORDER = ("date_time", "arrived_at", "srch_ci", "srch_co", "srch_children_cnt")
_GROUP_COLUMNS = ("hotel_id", "with_children", "customer_preference")


def report_days_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "day date, hotel_id bigint, with_children string, customer_preference string, "
        "booking_count bigint, avg_tmpr_c double"
    )
    return KeyedTable(
        spark, f"{folder}/report_days", schema, keys=["day"], few_keys=True
    )


def aggregate_report_days(report_days: DataFrame) -> DataFrame:
    """Return the warm check-in count and mean temperature per hotel, children flag and stay band."""
    weighted_mean = F.expr(
        "sum(booking_count * avg_tmpr_c) / sum(booking_count) AS mean_c"
    )
    grouped = report_days.filter("booking_count > 0").groupBy(*_GROUP_COLUMNS)
    return grouped.agg(F.sum("booking_count").alias("booking_count"), weighted_mean)


def _latest_versions(bookings: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        split_by_key_completeness(bookings)[0], BOOKING_KEY, _VERSION_ORDER
    ).sortWithinPartitions("id")


def _sum_booking_deltas(moves: DataFrame) -> DataFrame:
    return (
        moves.groupBy("day", *_GROUP_COLUMNS)
        .agg(F.sum("booking_count").alias("booking_count"))
        .sortWithinPartitions("day")
    )


def _latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings).sortWithinPartitions("reading_date")


def _count_bookings_by_day(versions: DataFrame) -> DataFrame:
    """Sum the ``booking_count`` of booking versions by report group and check-in day."""
    return _sum_booking_deltas(
        label_stays(with_check_in(versions))
        .withColumnRenamed("check_in", "day")
        .dropna(subset="day")
    )


def _build_range_filter(values: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Build a filter on the min/max range of a single-column DataFrame, using literals to allow predicate pushdown."""
    (name,) = values.columns
    low, high = values.agg(F.min(name), F.max(name)).first()
    return lambda df, column: df.filter(F.col(column).between(F.lit(low), F.lit(high)))


class _WarmStayTables:
    """Manages the job's tables. Every write carries its batch label, so a replay skips completed writes."""

    def __init__(self, directory: DataFrame, folder: str):
        def open_table(name: str, combine: Callable[[DataFrame], DataFrame]) -> Table:
            return Table(
                directory.sparkSession,
                f"{folder}/{name}",
                combine=combine,
                compact_after=24,
            )

        self.directory = directory
        self.report = report_days_table(directory.sparkSession, folder)
        self.versions = open_table("versions", _latest_versions)
        self.counts = open_table("counts", _sum_booking_deltas)
        self.readings = open_table("readings", _latest_readings)

    def add_bookings(self, bookings: DataFrame, label: str) -> DataFrame:
        """Upsert newer booking versions, update the counts, and return the affected days."""
        with cached(_latest_versions(bookings)) as incoming:
            deltas = incoming.withColumn("booking_count", F.lit(1))
            if self.versions.version():
                existing = _build_range_filter(incoming.select("id"))(
                    self.versions.read(), "id"
                )
                new, old = (
                    df.select(*BOOKING_KEY, F.struct(*_VERSION_ORDER).alias(name))
                    for df, name in ((incoming, "new"), (existing, "old"))
                )
                newer = new.join(old, list(BOOKING_KEY), "left").filter(
                    "old IS NULL OR new > old"
                )
                unpivoted = newer.selectExpr(
                    *BOOKING_KEY,
                    "stack(2, new, 1, old, -1) AS (version, booking_count)",
                )
                deltas = unpivoted.select(*BOOKING_KEY, "version.*", "booking_count")
            daily_deltas = self.counts.append(_count_bookings_by_day(deltas), label)
            self.versions.append(incoming, label)
        return daily_deltas.select("day")

    def add_readings(self, readings: DataFrame, label: str) -> DataFrame:
        """Store usable readings and return the affected days."""
        return self.readings.append(_latest_readings(readings), label).selectExpr(
            "reading_date AS day"
        )

    def apply(self, bookings: DataFrame, readings: DataFrame, label: str) -> None:
        booking_days, reading_days = run_concurrently(
            bookings.sparkSession,
            lambda: self.add_bookings(bookings, label),
            lambda: self.add_readings(readings, label),
        )
        # Safe to collect: there is at most one row per calendar day.
        affected_days = booking_days.union(reading_days).distinct().collect()
        self.report.upsert(self._report_of(affected_days), label)

    def _report_of(self, days: Sequence[Row]) -> DataFrame:
        date_literals = ", ".join(f"DATE '{day}'" for (day,) in days)

        def read_affected_days(table: Table, column: str) -> DataFrame:
            return table.read().filter(
                f"{column} IN ({date_literals})" if days else "false"
            )

        hotel_weather = closest_weather(
            self.directory,
            with_geohash(read_affected_days(self.readings, "reading_date")),
        )
        warm_days = hotel_weather.filter("round(avg_tmpr_c, 6) > 0").select(
            "geohash", "reading_date", "avg_tmpr_c"
        )
        hotels = located_hotels(self.directory)
        hotel_counts = read_affected_days(self.counts, "day").join(hotels, "hotel_id")
        # A hotel has few count rows per day regardless of booking volume, so the directory identifies the skewed cells.
        joined = lookup_join(
            hotel_counts,
            warm_days,
            ["geohash"],
            "inner",
            skewed_like=hotels,
            scatter_by=["hotel_id"],
        )
        # Spark turns this filter into an additional join key.
        warm_counts = joined.filter("day = reading_date")
        # A placeholder row per day makes the upsert replace stale rows even for days with no remaining matches.
        placeholders = small_frame(self.report.spark, days, "day date").coalesce(1)
        return warm_counts.unionByName(placeholders, allowMissingColumns=True)


def track_warm_stays(
    changes: DataFrame,
    messages: DataFrame,
    directory: DataFrame,
    folder: str,
    *,
    warehouse: DataFrame,
    archive: DataFrame,
) -> StreamJob:
    """Backfill the report from ``warehouse`` and ``archive`` on the first run, then update it from both streams.

    A booking's latest version is counted if its hotel's closest readings on the check-in day average above zero.
    Amendments, corrections and closer readings revise earlier counts. Use ``aggregate_report_days`` to roll up the
    output table. ``directory`` should be materialized, and must not change for the lifetime of ``folder``.
    """
    tables = _WarmStayTables(directory, folder)
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    if not tables.report.has("start"):
        null_metadata = {
            "enqueued_time": null_timestamp,
            "message_id": F.lit(None).cast("bigint"),
        }
        archived = aggregate_daily_readings(
            filter_to_hotel_areas(archive, directory)
        ).withColumns(null_metadata)
        tables.apply(
            warehouse.withColumn("arrived_at", null_timestamp), archived, "start"
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        decoded = decode_weather(
            batch.filter("NOT is_booking").select(*messages.columns)
        )
        tables.apply(
            batch.filter("is_booking"),
            filter_to_hotel_areas(filter_usable_readings(decoded), directory),
            label,
        )

    bookings = changes.select(
        *BOOKING_KEY, *_VERSION_ORDER, F.lit(True).alias("is_booking")
    )
    combined = bookings.unionByName(
        messages.withColumn("is_booking", F.lit(False)), allowMissingColumns=True
    )
    writer = write_batches_idempotently(
        combined, folder, tables.report, write_batch, "append"
    )
    return StreamJob(
        writer,
        tables.report,
        start_bytes=estimate_size_bytes(warehouse) + estimate_size_bytes(archive),
    )
