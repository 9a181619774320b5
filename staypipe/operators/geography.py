"""Booking aggregates by country and city.

Where possible, bookings are pre-aggregated per hotel before joining the hotel table, so a popular hotel
contributes one row and does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import month_start
from staypipe.functions.numbers import sum_or_zero
from staypipe.functions.stays import has_children
from staypipe.operators.bookings import with_check_in
from staypipe.operators.skew import lookup_join, merge_group


def join_hotels(df: DataFrame, hotels: DataFrame) -> DataFrame:
    """Left join ``df``, which should have few rows per ``hotel_id``, to all cleaned hotel records with that id.

    An id with many records would be a hot key on the side of an outer join that cannot be split. An inner join
    can be split, so this unions an inner join with the unmatched rows instead. ``df`` is read twice.
    """
    records = hotels.withColumnRenamed("id", "hotel_id")
    unmatched = df.join(
        records.select("hotel_id").distinct(), "hotel_id", "anti"
    ).select(*df.columns)
    return unmatched.unionByName(
        lookup_join(records, df, ["hotel_id"], "inner"), allowMissingColumns=True
    )


def count_by_location(
    hotel_counts: DataFrame, hotels: DataFrame, location_col: str
) -> DataFrame:
    """Sum (hotel_id, booking_count) by a column of the hotel records, such as country or city.

    A booking counts once for each record of its hotel, and once under null if there is none.
    """
    record_counts = hotels.groupBy(F.col("id").alias("hotel_id"), location_col).agg(
        F.count("*").alias("records")
    )
    weighted_count = F.expr(
        "sum(booking_count * coalesce(records, 1)) AS booking_count"
    )
    return (
        hotel_counts.join(record_counts, "hotel_id", "left")
        .groupBy(location_col)
        .agg(weighted_count)
    )


def _expand_rollup_levels(
    df: DataFrame, detail_col: str, detail_level: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Replicate each row for three rollup levels: country and ``detail_col``, country, and grand total.

    Unlike ``rollup``, this includes the grand total level even when ``df`` is empty.
    """
    level = F.col("level")
    expanded = df.withColumn(
        "level", F.explode(F.lit([detail_level, "country", "all"]))
    ).select(
        level,
        F.when(level != "all", F.col("country")).alias("country"),
        F.when(level == detail_level, F.col(detail_col)).alias(detail_col),
        *metric_cols,
    )
    return expanded.unionByName(
        df.sparkSession.sql("SELECT 'all' AS level"), allowMissingColumns=True
    )


def rollup_by_city(valid_bookings: DataFrame, directory: DataFrame) -> DataFrame:
    """Count bookings, hotels and family bookings by city within country, by country and overall."""
    hotel_counts = valid_bookings.groupBy("hotel_id").agg(
        F.count("*").alias("booking_count"),
        F.col("hotel_id").isNotNull().cast("int").alias("hotel_count"),
        F.count_if(has_children()).alias("family_count"),
    )
    metric_cols = ["booking_count", "hotel_count", "family_count"]
    with_location = hotel_counts.join(
        directory.select("hotel_id", "country", "city"), "hotel_id", "left"
    )
    return (
        _expand_rollup_levels(with_location, "city", "city", metric_cols)
        .groupBy("level", "country", "city")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )


def estimate_distinct_guests(
    bookings: DataFrame, directory: DataFrame, sketch_bits: int = 15
) -> DataFrame:
    """Count bookings and estimate distinct guests by country and check-in month, by country and overall.

    Each country and month gets HyperLogLog sketches of ``2 ** sketch_bits`` registers (a standard error of
    0.6% by default). Totals union these sketches, so guests are not double-counted and no ids are shuffled.
    """
    valid_bookings = with_check_in(bookings).filter(
        "user_id IS NOT NULL AND check_in IS NOT NULL"
    )
    visits = valid_bookings.select(
        "hotel_id", "user_id", month_start("check_in").alias("check_in_month")
    )
    monthly_sketches = (
        lookup_join(visits, directory.select("hotel_id", "country"), ["hotel_id"])
        .select("*", merge_group())
        .groupBy("country", "check_in_month", "merge_group")
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("sketch"),
        )
    )
    return (
        _expand_rollup_levels(
            monthly_sketches, "check_in_month", "month", ["bookings", "sketch"]
        )
        .groupBy("level", "country", "check_in_month")
        .agg(
            sum_or_zero("bookings").alias("booking_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("guests"),
        )
    )


def stay_mix(stays: DataFrame, directory: DataFrame) -> DataFrame:
    """Count labelled stays per country, children flag and band, with each band's share of that country and flag."""
    hotel_counts = stays.groupBy(
        "hotel_id", "with_children", "customer_preference"
    ).count()
    counts = (
        hotel_counts.join(directory.select("hotel_id", "country"), "hotel_id", "left")
        .groupBy("country", "with_children", "customer_preference")
        .agg(F.sum("count").alias("booking_count"))
    )
    group_total = F.sum("booking_count").over(
        Window.partitionBy("country", "with_children")
    )
    return counts.withColumn("share", F.col("booking_count") / group_total)


def top_hotels(bookings: DataFrame, directory: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top hotels by distinct bookings per country and check-in month, with month-over-month change."""
    counts = (
        with_check_in(bookings)
        .filter("id IS NOT NULL AND hotel_id IS NOT NULL AND check_in IS NOT NULL")
        .groupBy("hotel_id", month_start("check_in").alias("check_in_month"))
        .agg(F.count_distinct("id").alias("booking_count"))
    )
    month_window = Window.partitionBy("hotel_id").orderBy("check_in_month")
    is_consecutive = F.lag("check_in_month").over(month_window) == F.add_months(
        "check_in_month", -1
    )
    previous_month_count = F.when(
        is_consecutive, F.lag("booking_count").over(month_window)
    ).otherwise(0)
    # Spark keeps only each task's top N rows before this window's shuffle, so a large country causes no skew.
    rank_window = Window.partitionBy("country", "check_in_month").orderBy(
        F.desc("booking_count"), "hotel_id"
    )
    return (
        counts.withColumn("month_change", F.col("booking_count") - previous_month_count)
        .join(directory.select("hotel_id", "country", "name"), "hotel_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "country",
            "check_in_month",
            "place",
            "hotel_id",
            "name",
            "booking_count",
            "month_change",
        )
    )
