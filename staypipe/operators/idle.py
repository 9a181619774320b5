"""Compute idle days (gaps between a hotel's check-ins) and classify bookings as valid or invalid.

A hotel's bookings are ordered by check-in and then by all columns. Idle days are the days since the previous
booking, so only the first booking of a day can have a gap. A window over raw bookings would send all rows of
a hot hotel key to one task. To avoid this skew, bookings are first aggregated to one row per hotel and day,
which bounds each window partition by the number of dates. When all bookings are returned, and therefore
shuffled anyway, only the hot keys are pre-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.stays import MAX_IDLE_DAYS, is_valid_gap
from staypipe.operators.bookings import with_check_in
from staypipe.operators.skew import split_hot_keys


def days_since_previous_check_in() -> Column:
    """Return the gap in days, or null for a hotel's first check-in. Rows must be unique by (hotel_id, check_in)."""
    return F.datediff(
        "check_in",
        F.lag("check_in").over(Window.partitionBy("hotel_id").orderBy("check_in")),
    )


def _filter_valid_check_ins(bookings: DataFrame) -> DataFrame:
    """Keep bookings with a parseable check-in date. The rest are excluded from gap calculations."""
    return with_check_in(bookings).filter("check_in IS NOT NULL")


def compute_check_in_gaps(bookings: DataFrame) -> DataFrame:
    """Return each hotel's distinct check-in dates with the preceding ``gap``. Null hotel IDs form one group."""
    check_in_dates = (
        _filter_valid_check_ins(bookings).select("hotel_id", "check_in").distinct()
    )
    return check_in_dates.withColumn("gap", days_since_previous_check_in())


def _get_first_daily_bookings(bookings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and idle_days for the first booking per hotel and day, except on a hotel's first day."""
    # Columns after the last requested one would only break ties between rows with identical output.
    sort_columns = bookings.columns[: max(map(bookings.columns.index, columns)) + 1]
    return (
        _filter_valid_check_ins(bookings)
        .groupBy("hotel_id", "check_in")
        .agg(F.min(F.struct(*sort_columns)).alias("opener"))
        .select(
            *(f"opener.{name}" for name in columns),
            days_since_previous_check_in().alias("idle_days"),
        )
        .filter(F.col("idle_days").isNotNull())
    )


def valid_bookings(
    bookings: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return bookings that follow 2 to 30 idle days, with idle_days. Pass ``columns`` to enable column pruning."""
    return _get_first_daily_bookings(bookings, columns or bookings.columns).filter(
        is_valid_gap()
    )


def count_valid_bookings(bookings: DataFrame) -> DataFrame:
    """Return (hotel_id, booking_count) for valid bookings, using only check-in dates rather than full rows."""
    valid_gaps = compute_check_in_gaps(bookings).filter(is_valid_gap("gap"))
    return valid_gaps.groupBy("hotel_id").agg(F.count("*").alias("booking_count"))


def _compute_idle_days_by_hotel(bookings: DataFrame) -> DataFrame:
    """Return distinct (booking, idle_days) rows using a single shuffle partitioned by hotel."""
    hotel_window = Window.partitionBy("hotel_id").orderBy("check_in", *bookings.columns)
    row = F.struct(*bookings.columns)

    def days_since(offset: int) -> Column:
        return F.coalesce(
            F.datediff("check_in", F.lag("check_in", offset).over(hotel_window)),
            F.lit(0),
        )

    # Duplicates are adjacent and get 0 idle days, so they are redundant unless the previous row has a nonzero gap.
    is_duplicate = row.eqNullSafe(F.lag(row).over(hotel_window)) & (days_since(2) == 0)
    # Repartition first; the window's own shuffle would carry every booking a second time in the ``row`` struct.
    partitioned = with_check_in(bookings.repartition("hotel_id"))
    flagged = partitioned.withColumns(
        {"idle_days": days_since(1), "_is_repeat": is_duplicate}
    )
    return flagged.filter("NOT _is_repeat").select(*bookings.columns, "idle_days")


def _compute_idle_days_skewed(bookings: DataFrame) -> DataFrame:
    """Compute the same result as ``_compute_idle_days_by_hotel`` for hotels that may be too large for one task.

    Gaps are attached without a join: each day's first booking is grouped with its source rows in the shuffle
    that deduplication already requires. That shuffle is keyed on all columns, so it has no hot key. Duplicates
    of a first booking fall on the same day and get 0 idle days. First bookings incur three extra shuffles.
    """
    columns = bookings.columns
    grouped = (
        bookings.unionByName(
            _get_first_daily_bookings(bookings, columns), allowMissingColumns=True
        )
        .groupBy(*columns)
        .agg(
            F.max("idle_days").alias("gap"),
            F.count_if(F.col("idle_days").isNull()).alias("copies"),
        )
    )
    idle_days_sql = "CASE WHEN gap IS NULL THEN array(0) WHEN copies = 1 THEN array(gap) ELSE array(gap, 0) END"
    return grouped.withColumn("idle_days", F.explode(F.expr(idle_days_sql))).drop(
        "gap", "copies"
    )


def validate_bookings(bookings: DataFrame) -> DataFrame:
    """Return all valid bookings and deduplicated invalid bookings, with idle_days and is_valid.

    Large inputs are scanned several times, starting with a pass to detect hot hotel keys.
    """
    regular_bookings, hot_key_bookings = split_hot_keys(bookings, ["hotel_id"])
    result = _compute_idle_days_by_hotel(regular_bookings)
    if hot_key_bookings is not None:
        result = result.union(_compute_idle_days_skewed(hot_key_bookings))
    return result.withColumn("is_valid", is_valid_gap())


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate_bookings`` into valid and invalid bookings."""
    is_valid = F.col("is_valid")
    return validated.filter(is_valid).drop("is_valid"), validated.filter(
        ~is_valid
    ).drop("is_valid")


def summarize_idle_days(bookings: DataFrame) -> DataFrame:
    """Summarize each hotel's check-in dates, valid and long gap counts, and maximum and median gap."""
    gaps = compute_check_in_gaps(bookings.filter(F.col("hotel_id").isNotNull()))
    return gaps.groupBy("hotel_id").agg(
        F.count("*").alias("check_in_days"),
        F.min("check_in").alias("first_check_in"),
        F.max("check_in").alias("last_check_in"),
        F.count_if(is_valid_gap("gap")).alias("valid_gaps"),
        F.count_if(F.col("gap") > MAX_IDLE_DAYS).alias("long_gaps"),
        F.max("gap").alias("max_gap"),
        F.median("gap").alias("median_gap"),
    )
