"""Weather readings: decoding, validation, daily means and aggregations by geohash cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import month_start, parse_iso_date, with_parsed_date
from staypipe.functions.geo import (
    AREA_LENGTH,
    geohash_prefixes,
    geohash,
    is_valid_coordinate,
)
from staypipe.functions.numbers import finite_or_null, is_finite
from staypipe.operators.messages import decode_bodies
from staypipe.operators.skew import lookup_join, repartition_small_scan
from staypipe.operators.upsert import count_row_occurrences, get_max_row_per_key
from staypipe.schemas import WEATHER
from staypipe.scratch import materialize

POINT_KEY = ("lat", "lng")
POINT_DAY_KEY = (*POINT_KEY, "reading_date")


def decode_weather(messages: DataFrame) -> DataFrame:
    """Parse each message body, adding the eight weather columns and a ``malformed`` flag."""
    return decode_bodies(repartition_small_scan(messages), WEATHER)


def with_geohash(readings: DataFrame) -> DataFrame:
    """Add ``geohash_weather``, the five-character geohash of ``lat`` and ``lng``."""
    return readings.withColumn("geohash_weather", geohash("lat", "lng"))


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with valid coordinates, a valid date and a finite temperature, and add ``reading_date``."""
    valid_readings = readings.filter(
        is_valid_coordinate("lat", "lng") & is_finite("avg_tmpr_c")
    )
    return with_parsed_date(valid_readings, "reading_date", "wthr_date").filter(
        "reading_date IS NOT NULL"
    )


def unusable_readings(readings: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_usable_readings``, with the first failed check as ``reason``."""
    reason = (
        F.when(~is_valid_coordinate("lat", "lng"), "bad_coordinates")
        .when(parse_iso_date("wthr_date").isNull(), "bad_date")
        .when(finite_or_null("avg_tmpr_c").isNull(), "bad_temperature")
    )
    return readings.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Average the distinct usable temperatures per point and day, so duplicates do not bias the mean.

    ``source_rows`` counts the usable input rows, including duplicates.
    """
    temperature_counts = (
        filter_usable_readings(readings).groupBy(*POINT_DAY_KEY, "avg_tmpr_c").count()
    )
    daily_readings = temperature_counts.groupBy(*POINT_DAY_KEY).agg(
        F.avg("avg_tmpr_c").alias("avg_tmpr_c"), F.sum("count").alias("source_rows")
    )
    return with_geohash(daily_readings)


def with_date_partitions(daily_readings: DataFrame) -> DataFrame:
    """Derive year, month and day partition columns from ``reading_date``, ignoring the source partition."""
    reading_date = F.col("reading_date")
    return daily_readings.withColumns(
        {
            "year": F.year(reading_date),
            "month": F.month(reading_date),
            "day": F.dayofmonth(reading_date),
        }
    )


def get_latest_readings(usable_messages: DataFrame) -> DataFrame:
    """Return the latest reading per point and day. Later messages supersede earlier ones."""
    return get_max_row_per_key(
        usable_messages, POINT_DAY_KEY, ["enqueued_time", "message_id", "avg_tmpr_c"]
    )


def aggregate_monthly_by_cell(daily_readings: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_daily_readings`` by month and geohash cell at precisions 3, 4 and 5.

    Readings are pre-aggregated per point and month, with the days stored as a bitmask. This makes the input
    to the three precisions about thirty times smaller and avoids distinct counts of points and days.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(reading_date))")
    monthly_by_point = daily_readings.groupBy(
        *POINT_KEY, month_start("reading_date").alias("month_start")
    ).agg(
        F.count("*").alias("readings"),
        F.bit_or(day_bit).alias("day_bits"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
        F.sum("avg_tmpr_c").alias("sum_c"),
    )
    return (
        with_geohash(monthly_by_point)
        .withColumn("cell", F.explode(geohash_prefixes("geohash_weather")))
        .groupBy("cell", "month_start")
        .agg(
            F.length("cell").alias("precision"),
            F.sum("readings").alias("readings"),
            F.count("*").alias("points"),
            F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("days"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
            (F.sum("sum_c") / F.sum("readings")).alias("mean_c"),
        )
    )


def find_warm_spells(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which all usable readings in a precision-5 geohash cell exceed 0 Celsius."""
    warm_days = (
        with_geohash(filter_usable_readings(readings))
        .groupBy("geohash_weather", "reading_date")
        .agg(F.min("avg_tmpr_c").alias("low_c"), F.max("avg_tmpr_c").alias("high_c"))
        .filter(F.col("low_c") > 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("geohash_weather").orderBy("reading_date")
    )
    return (
        warm_days.withColumn("spell", F.unix_date("reading_date") - row_number)
        .groupBy("geohash_weather", "spell")
        .agg(
            F.min("reading_date").alias("first_day"),
            F.max("reading_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("high_c").alias("peak_c"),
        )
        .drop("spell")
    )


def find_suspect_readings(
    readings: DataFrame, unit_tolerance_c: float = 0.5, area_tolerance_c: float = 3.0
) -> DataFrame:
    """Return usable daily readings that fail a quality check, with their area's daily point count and median.

    ``unit_conflict``: a source row's Fahrenheit and Celsius values disagree. ``misfiled``: a source row is in the
    wrong date partition. ``outlier``: the area has at least three points, and this one differs from their median
    by more than ``area_tolerance_c``.
    """

    def exceeds_tolerance(reference_c: Column, tolerance: float) -> Column:
        return F.round(F.abs(reference_c - F.col("avg_tmpr_c")), 6) > tolerance

    partition_matches_date = "year <=> year(reading_date) AND month <=> month(reading_date) AND day <=> day(reading_date)"
    flags = {
        "unit_conflict": F.count_if(
            exceeds_tolerance(
                (finite_or_null("avg_tmpr_f") - 32) * 5 / 9, unit_tolerance_c
            )
        )
        > 0,
        "misfiled": ~F.every(F.expr(partition_matches_date)),
    }
    daily_readings = materialize(
        filter_usable_readings(readings)
        .groupBy(*POINT_DAY_KEY, "avg_tmpr_c")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
        .groupBy(*POINT_DAY_KEY)
        .agg(
            F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
            *(F.bool_or(name).alias(name) for name in flags)
        )
        .withColumn("area", geohash(*POINT_KEY, AREA_LENGTH))
    )
    # An exact median is cheap here: Spark counts distinct values before the shuffle, and temperatures have low cardinality.
    area_day_key = ["area", "reading_date"]
    metrics = {"area_points": F.count("*"), "area_median_c": F.median("avg_tmpr_c")}
    area_stats = daily_readings.groupBy(area_day_key).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    is_outlier = (F.col("area_points") >= 3) & exceeds_tolerance(
        F.col("area_median_c"), area_tolerance_c
    )
    return (
        lookup_join(
            daily_readings, area_stats, area_day_key, "inner", scatter_by=POINT_KEY
        )
        .select(
            *POINT_DAY_KEY, "avg_tmpr_c", *metrics, *flags, is_outlier.alias("outlier")
        )
        .filter("unit_conflict OR misfiled OR outlier")
    )


def estimate_temperature_quantiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return each area's reading count and p5, p50 and p95 temperatures, with relative rank error ``1 / accuracy``."""
    valid_readings = readings.filter(
        is_valid_coordinate("lat", "lng") & is_finite("avg_tmpr_c")
    )
    probabilities = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    area_stats = valid_readings.groupBy(
        geohash("lat", "lng", AREA_LENGTH).alias("cell")
    ).agg(
        F.count("*").alias("readings"),
        F.percentile_approx("avg_tmpr_c", list(probabilities.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    )
    return area_stats.select("cell", "readings", *quantile_columns)


def reconcile_topic(archive: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Count distinct readings in the archive only, the topic only or both, plus redeliveries, per ``wthr_date``."""

    def normalize_readings(df: DataFrame) -> DataFrame:
        numeric_columns = (
            finite_or_null(name).alias(name) for name in (*POINT_KEY, "avg_tmpr_c")
        )
        return df.select("wthr_date", *numeric_columns)

    in_archive = F.col("in_first") > 0
    in_topic = F.col("in_second") > 0
    return (
        count_row_occurrences(
            normalize_readings(archive),
            normalize_readings(decoded_messages.filter(~F.col("malformed"))),
        )
        .groupBy("wthr_date")
        .agg(
            F.count_if(in_archive & in_topic).alias("in_both"),
            F.count_if(~in_topic).alias("archive_only"),
            F.count_if(~in_archive).alias("topic_only"),
            F.sum(F.greatest(F.col("in_second") - 1, F.lit(0))).alias("redelivered"),
        )
    )


def is_warm() -> Column:
    """Return a predicate that is true when a reading's temperature is finite and above 0 Celsius."""
    return (F.col("avg_tmpr_c") > 0) & is_finite("avg_tmpr_c")
