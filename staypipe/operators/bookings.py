"""Booking-level reports: stay bands, occupancy, monthly counts and data quality."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import month_start, with_parsed_date, explode_date_range
from staypipe.functions.numbers import sum_or_zero
from staypipe.functions.stays import (
    TWO_TIER_STAY_BANDS,
    STAY_BANDS,
    check_in,
    has_children,
    is_plausible_stay,
    stay_band,
    stay_duration,
    with_children,
)
from staypipe.operators.upsert import get_max_row_per_key
from staypipe.schemas import BOOKING_KEY


def label_stays(bookings: DataFrame) -> DataFrame:
    """Rename ``id`` to booking_id and add the stay duration, its band under both schemes and a children flag."""
    labels = {
        "customer_preference": stay_band(),
        "preference_as_written": stay_band(TWO_TIER_STAY_BANDS),
        "with_children": with_children(),
    }
    renamed = bookings.withColumnRenamed("id", "booking_id")
    return renamed.withColumn("stay_duration", stay_duration()).withColumns(labels)


def with_check_in(bookings: DataFrame) -> DataFrame:
    """Add the check_in date, null if it cannot be parsed."""
    return with_parsed_date(bookings, "check_in", "srch_ci")


def with_stay(bookings: DataFrame) -> DataFrame:
    """Add check_in, check_out and stay_duration, each null if a date it depends on cannot be parsed."""
    with_dates = with_parsed_date(with_check_in(bookings), "check_out", "srch_co")
    return with_dates.withColumn("stay_duration", F.datediff("check_out", "check_in"))


def plausible_stays(bookings: DataFrame) -> DataFrame:
    """Return bookings with parseable dates 1 to 29 days apart, adding check_in, check_out and stay_duration."""
    return with_stay(bookings).filter(is_plausible_stay())


def band_counts() -> list[Column]:
    """Return count aggregates over ``stay_duration``: short_stays, standard_stays, extended_stays, long_stays."""
    return [
        F.expr(f"count_if({band.condition}) AS {band.name}_stays")
        for band in STAY_BANDS
    ]


def preference_profile(bookings: DataFrame) -> DataFrame:
    """Count each hotel's bookings per stay band and find its most frequent band. Ties go to the shorter band."""
    hotel_counts = (
        bookings.filter(F.col("hotel_id").isNotNull())
        .withColumn("stay_duration", stay_duration())
        .groupBy("hotel_id")
        .agg(*band_counts(), F.count("*").alias("bookings"))
    )
    count_cols = [f"{band.name}_stays" for band in STAY_BANDS]
    when_clauses = " ".join(
        f"WHEN {name} THEN '{band.label}'" for name, band in zip(count_cols, STAY_BANDS)
    )
    return hotel_counts.selectExpr(
        "hotel_id",
        *count_cols,
        f"bookings - ({' + '.join(count_cols)}) AS erroneous",
        f"CASE greatest({', '.join(count_cols)}) WHEN 0 THEN NULL {when_clauses} END AS top_preference",
    )


def get_latest_versions(bookings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the id and ``order_cols`` of each booking's maximum row by those columns, ignoring null ids."""
    return get_max_row_per_key(
        bookings.filter(F.col("id").isNotNull()), ["id"], order_cols
    )


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Count stays, arrivals and family stays per hotel and occupied night, using each booking's latest version.

    To avoid exploding every stay into nights, each stay emits +1 at check-in and -1 at check-out. Occupancy
    is the running sum of these deltas per hotel.
    """
    latest = get_latest_versions(
        bookings, ["date_time", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"]
    )
    stays = plausible_stays(latest.filter(F.col("hotel_id").isNotNull()))
    events_expr = "stack(2, check_in, 1, check_out, -1) AS (day, step)"
    daily_deltas = (
        stays.select("hotel_id", has_children().alias("family"), F.expr(events_expr))
        .groupBy("hotel_id", "day")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("sum(if(family, step, 0)) AS family_step"),
            F.expr("count_if(step > 0) AS arrivals"),
        )
    )
    day_window = Window.partitionBy("hotel_id").orderBy("day")
    intervals = daily_deltas.withColumns(
        {
            "stays": F.sum("step").over(day_window),
            "family_stays": F.sum("family_step").over(day_window),
            "until": F.date_sub(F.lead("day").over(day_window), 1),
        }
    )
    nights = explode_date_range(intervals.filter("stays > 0"), "night", "day", "until")
    return nights.selectExpr(
        "hotel_id",
        "night",
        "stays",
        "if(night = day, arrivals, 0) AS arrivals",
        "family_stays",
    )


def vacancy_spells(bookings: DataFrame) -> DataFrame:
    """Return the ranges of consecutive vacant nights between each hotel's first and last occupied night."""
    stays = plausible_stays(bookings.filter("hotel_id IS NOT NULL"))
    longest_stays = stays.groupBy("hotel_id", "check_in").agg(
        F.max("check_out").alias("check_out")
    )
    preceding_window = (
        Window.partitionBy("hotel_id")
        .orderBy("check_in")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_stays.withColumn(
            "first_night", F.max("check_out").over(preceding_window)
        )
        .filter(F.col("first_night") < F.col("check_in"))
        .select(
            "hotel_id",
            "first_night",
            F.date_sub("check_in", 1).alias("last_night"),
            F.datediff("check_in", "first_night").alias("nights"),
        )
    )


def monthly_counts(bookings: DataFrame) -> DataFrame:
    """Return (hotel_id, check_in_month, booking_count). Null hotel ids and unparseable dates form their own groups."""
    month = month_start(check_in()).alias("check_in_month")
    return bookings.groupBy("hotel_id", month).agg(F.count("*").alias("booking_count"))


def monthly_count_changes(
    counts: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply added and removed bookings to ``monthly_counts``, returning rows before, added, removed and after."""
    count_dfs = [
        counts.withColumnRenamed("booking_count", "rows_before"),
        monthly_counts(added).withColumnRenamed("booking_count", "rows_added"),
        monthly_counts(removed).withColumnRenamed("booking_count", "rows_removed"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    totals = [
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "rows_added", "rows_removed")
    ]
    rows_after = F.col("rows_before") + F.col("rows_added") - F.col("rows_removed")
    return (
        unioned.groupBy("hotel_id", "check_in_month")
        .agg(*totals)
        .withColumn("rows_after", rows_after)
    )


def quality_report(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return (rule, failed_rows, total_rows) for each data quality rule that downstream jobs depend on.

    Bookings are scanned once and aggregated in stages: by distinct row, by key, by hotel and overall.
    """
    row_rules = {
        "null_key": "id IS NULL OR hotel_id IS NULL",
        "null_date_time": "date_time IS NULL",
        "bad_check_in": "check_in IS NULL",
        "bad_check_out": "check_out IS NULL",
        "bad_stay": "NOT plausible",
        "bad_children": "srch_children_cnt IS NULL OR srch_children_cnt < 0",
    }
    rule_names = [*row_rules, "repeated_row", "conflicting_key"]

    def build_sums(*names: str) -> list[Column]:
        return [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*names, "total_rows")
        ]

    row_counts = bookings.groupBy(*bookings.columns).agg(F.count("*").alias("copies"))
    failures_by_key = (
        with_stay(row_counts)
        .withColumn("plausible", is_plausible_stay())
        .groupBy(*BOOKING_KEY)
        .agg(
            *(
                F.expr(f"sum(if({condition}, copies, 0)) AS {rule}")
                for rule, condition in row_rules.items()
            ),
            F.expr("sum(copies - 1) AS repeated_row"),
            F.expr(
                f"if({row_rules['null_key']} OR count(*) = 1, 0, sum(copies)) AS conflicting_key"
            ),
            F.expr("sum(copies) AS total_rows"),
        )
    )
    known_hotels = hotels.selectExpr("id AS hotel_id", "true AS listed").distinct()
    return (
        failures_by_key.groupBy("hotel_id")
        .agg(*build_sums(*rule_names))
        .join(known_hotels, "hotel_id", "left")
        .withColumn(
            "unknown_hotel",
            F.expr("if(hotel_id IS NOT NULL AND listed IS NULL, total_rows, 0)"),
        )
        .agg(*build_sums(*rule_names, "unknown_hotel"))
        .unpivot("total_rows", None, "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )
