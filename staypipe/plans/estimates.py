"""Approximate queries: samples, sketches and models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.models import classifiers, forecast, gaps, segments
from staypipe.operators import sampling
from staypipe.operators.geography import estimate_distinct_guests
from staypipe.operators.idle import validate_bookings
from staypipe.operators.ranges import compute_equal_count_bounds
from staypipe.operators.weather import (
    aggregate_daily_readings,
    estimate_temperature_quantiles,
)
from staypipe.plans.hotels import materialize_directory
from staypipe.sources.dataset import Dataset

# Default train/test split points: models are trained on earlier data and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 1, 20)
FORECAST_START = date(2024, 2, 1)


def booking_capped_preview(
    spark: SparkSession, data_dir: str, source_cap: int = 20_000, target_cap: int = 10
) -> DataFrame:
    """Preview a limited number of source and warehouse rows without writing anything."""
    data = Dataset(spark, data_dir)
    source = sampling.preview(data.bookings, source_cap).select(
        F.lit("source").alias("origin"), "*"
    )
    target = sampling.preview(data.booking_warehouse, target_cap).select(
        F.lit("target").alias("origin"), "*"
    )
    return source.unionByName(target)


def booking_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of booking rows for cheaper analysis."""
    return sampling.sample_rows(Dataset(spark, data_dir).bookings, fraction, seed)


def booking_sample_by_hotel(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Validate all bookings for a reproducible random sample of hotels, so idle days remain accurate."""
    sampled = sampling.sample_hotels(Dataset(spark, data_dir).bookings, fraction, seed)
    return validate_bookings(sampled).select(
        "id", "hotel_id", "srch_ci", "idle_days", "is_valid"
    )


def approx_busy_hotels(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the hotels that account for at least ``share`` of all bookings, with approximate counts."""
    return sampling.find_busy_hotels(Dataset(spark, data_dir).bookings, share)


def approx_extract_bounds(
    spark: SparkSession, data_dir: str, slices: int = 10
) -> DataFrame:
    """Compute ID bounds that split bookings into roughly equal-sized partitions for a parallel extract."""
    return compute_equal_count_bounds(Dataset(spark, data_dir).bookings, slices)


def approx_guests_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per hotel country and check-in month, with country subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return estimate_distinct_guests(data.bookings, materialize_directory(data))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each precision-3 geohash cell."""
    return estimate_temperature_quantiles(Dataset(spark, data_dir).weather)


def stay_band_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the stay band for bookings at or after ``cutoff``, including those with invalid dates."""
    return classifiers.predict_stay_bands(Dataset(spark, data_dir).bookings, cutoff)


def children_flag_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each booking at or after ``cutoff`` includes children, even if the count is missing."""
    return classifiers.predict_children(Dataset(spark, data_dir).bookings, cutoff)


def temperature_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for each weather point's missing days and the held-out 10th and 20th of each month."""
    return gaps.backtest_gap_fill(
        aggregate_daily_readings(Dataset(spark, data_dir).weather)
    )


def hotel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into four segments by stay band distribution and share of bookings with children."""
    return segments.segment_hotels(Dataset(spark, data_dir).bookings)


def checkin_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual check-ins per hotel for two weeks from ``start``, to anticipate idle days."""
    return forecast.forecast_check_ins(Dataset(spark, data_dir).bookings, start)
