"""Booking change history and late-arriving data metrics."""

from collections.abc import Callable

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import (
    truncate_to_day,
    epoch_seconds,
    month_start,
    seconds_between,
)
from staypipe.operators.bookings import plausible_stays
from staypipe.operators.skew import split_hot_keys
from staypipe.scratch import materialize
from staypipe.session import shuffle_partitions

STATE_COLUMNS = ("hotel_id", "srch_ci", "srch_co", "srch_children_cnt")


def _deduplicate_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "date_time").agg(F.max("state").alias("state"))


def _with_sequence_columns(
    rows: DataFrame, group: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Add each row's ``position``, ``previous`` state and ``next_time`` within its ``group``, ordered by time."""
    time_window = Window.partitionBy(*group).orderBy("date_time")
    return rows.withColumns(
        {
            "position": F.row_number().over(time_window),
            "previous": F.lag("state").over(time_window),
            "next_time": F.lead("date_time").over(time_window),
        }
    )


def _with_periods(rows: DataFrame) -> DataFrame:
    """Add ``period``, a time-ordered quantile bucket that distributes rows roughly evenly across the cluster."""
    with_seconds = rows.withColumn("seconds", epoch_seconds("date_time"))
    num_buckets = 4 * shuffle_partitions(rows.sparkSession)
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
        inputCol="seconds",
        outputCol="period",
    )
    return discretizer.fit(with_seconds).transform(with_seconds).drop("seconds")


def _with_sequence_columns_by_period(rows: DataFrame) -> DataFrame:
    """Apply ``_with_sequence_columns`` per period and correct the boundaries, for ids too large for one task."""
    period_window = Window.partitionBy("id").orderBy("period")
    boundaries = (
        rows.groupBy("id", "period")
        .agg(
            F.count("*").alias("size"),
            F.min("date_time").alias("start"),
            F.max_by("state", "date_time").alias("last"),
        )
        .select(
            "id",
            "period",
            (F.sum("size").over(period_window) - F.col("size")).alias("rows_before"),
            F.lag("last").over(period_window).alias("state_before"),
            F.lead("start").over(period_window).alias("time_after"),
        )
    )
    joined = _with_sequence_columns(rows, ("id", "period")).join(
        boundaries, ["id", "period"]
    )
    return joined.select(
        *rows.columns,
        (F.col("rows_before") + F.col("position")).cast("int").alias("position"),
        F.coalesce("previous", "state_before").alias("previous"),
        F.coalesce("next_time", "time_after").alias("next_time"),
    )


def _build_versions(
    states: DataFrame, add_sequence_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    changes = (
        add_sequence_columns(states)
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select(*states.columns)
    )
    return add_sequence_columns(changes).select(
        "id",
        F.col("position").alias("version_no"),
        "state.*",
        F.col("date_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
    )


def version_history(bookings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each booking's hotel, dates and number of children.

    Rows with the same id and timestamp are deduplicated to the maximum state. Non-skewed ids need one shuffle.
    Hot keys, such as placeholder ids, are split into time periods and sorted across many tasks.
    """
    rows = bookings.dropna(subset=["id", "date_time"]).select(
        "id", "date_time", F.struct(*STATE_COLUMNS).alias("state")
    )
    regular_rows, hot_rows = split_hot_keys(rows, ["id"])
    history = _build_versions(
        _deduplicate_states(regular_rows.repartition("id")), _with_sequence_columns
    )
    if hot_rows is None:
        return history
    return history.union(
        _build_versions(
            _with_periods(materialize(_deduplicate_states(hot_rows))),
            _with_sequence_columns_by_period,
        )
    )


def booking_pace(versions: DataFrame) -> DataFrame:
    """Compute cumulative booked nights per hotel and stay month from a ``version_history``, for each day they change.

    A version adds its nights on valid_from and subtracts them on valid_to. A stay of at most 29 nights spans at
    most two months. The running total is over daily aggregates, so the number of days bounds its window size.
    """
    month_offset = F.explode(F.array(F.lit(0), F.lit(1)))
    nights = F.datediff(
        F.least("check_out", F.add_months("stay_month", 1)),
        F.greatest("check_in", "stay_month"),
    )
    deltas_expr = (
        "stack(2, date(valid_from), nights, date(valid_to), -nights) AS (as_of, pickup)"
    )
    cumulative_window = Window.partitionBy("hotel_id", "stay_month").orderBy("as_of")
    return (
        plausible_stays(versions.filter("hotel_id IS NOT NULL"))
        .withColumn("later", month_offset)
        .withColumn("stay_month", F.add_months(month_start("check_in"), "later"))
        .withColumn("nights", nights)
        .filter("nights > 0")
        .selectExpr("hotel_id", "stay_month", deltas_expr)
        .groupBy("hotel_id", "stay_month", "as_of")
        .agg(F.sum("pickup").alias("pickup"))
        .filter("as_of IS NOT NULL AND pickup != 0")
        .withColumn("nights_on_books", F.sum("pickup").over(cumulative_window))
    )


def lateness_by_day(changes: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Count rows per arrival day missed by a nightly watermark (late) or even with a lookback (very late)."""
    event_time = F.col("date_time")
    arrival_time = F.col("arrived_at")
    watermark = truncate_to_day("arrived_at")
    return changes.groupBy(arrival_time.cast("date").alias("arrival_date")).agg(
        F.count("*").alias("arrived_rows"),
        F.count_if(event_time.isNull()).alias("undated_rows"),
        F.count_if(event_time < watermark).alias("late_rows"),
        F.count_if(
            event_time < watermark - F.make_dt_interval(F.lit(lookback_days))
        ).alias("very_late_rows"),
        F.count_if(event_time > arrival_time).alias("future_rows"),
        F.floor(F.max(seconds_between(event_time, arrival_time)))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )
