"""Forecast daily check-ins as each hotel's baseline level multiplied by its weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.functions.dates import explode_date_range
from staypipe.functions.stays import STAY_BANDS
from staypipe.operators.bookings import band_counts, with_check_in, with_stay
from staypipe.scratch import materialize

_WEEKDAYS = [f"weekday_{index}" for index in range(7)]


def _hotel_weekday_features(bookings: DataFrame, start: date, weeks: int) -> DataFrame:
    """Return each hotel's recent check-in counts by weekday and ``kind``, the index of its most frequent stay band."""
    is_recent = F.col("check_in") >= start - timedelta(weeks=weeks)
    weekday_counts = (
        F.count_if(is_recent & (F.weekday("check_in") == n)).alias(name)
        for n, name in enumerate(_WEEKDAYS)
    )
    hotels_df = (
        with_stay(bookings)
        .filter(F.col("check_in") < start)
        .groupBy("hotel_id")
        .agg(*weekday_counts, *band_counts())
    )
    stays_by_band = F.array(*(f"{band.name}_stays" for band in STAY_BANDS))
    return hotels_df.select(
        "hotel_id",
        *_WEEKDAYS,
        F.array_position(stays_by_band, F.array_max(stays_by_band)).alias("kind"),
    )


def forecast_check_ins(
    bookings: DataFrame,
    start: date,
    days: int = 14,
    weeks: int = 8,
    prior_bookings: float = 100.0,
) -> DataFrame:
    """Return forecast and actual check-ins for ``days`` days from ``start``, for each hotel with an earlier check-in.

    Only check-ins before ``start`` are used for training. The level is the hotel's mean over the last ``weeks`` weeks.
    Most hotels have too few bookings to estimate weekly seasonality, so it is smoothed toward the pooled seasonality
    of all hotels with the same most frequent stay band, using a pseudo-count of ``prior_bookings``.
    """
    valid_df = bookings.filter("hotel_id IS NOT NULL")
    hotels_df = materialize(_hotel_weekday_features(valid_df, start, weeks))
    pooled_counts = [F.sum(name) + 1 for name in _WEEKDAYS]
    seasonality_df = hotels_df.groupBy("kind").agg(
        F.array(*(count / sum(pooled_counts) for count in pooled_counts)).alias(
            "pattern"
        )
    )

    end = start + timedelta(days=days - 1)
    weekday = F.weekday("check_in")
    total = sum(map(F.col, _WEEKDAYS))
    smoothed_count = (
        F.get(F.array(*_WEEKDAYS), weekday) + F.get("pattern", weekday) * prior_bookings
    )
    # Safe to broadcast: there is at most one row per stay band.
    joined_df = hotels_df.join(F.broadcast(seasonality_df), "kind")
    forecasts_df = explode_date_range(
        joined_df, "check_in", F.lit(start), F.lit(end)
    ).select(
        "hotel_id",
        "check_in",
        (total / weeks * smoothed_count / (total + prior_bookings)).alias("forecast"),
    )
    actuals_df = (
        with_check_in(valid_df)
        .filter(F.col("check_in").between(start, end))
        .groupBy("hotel_id", "check_in")
        .count()
    )
    return forecasts_df.join(actuals_df, ["hotel_id", "check_in"], "left").select(
        "hotel_id",
        "check_in",
        F.coalesce("count", F.lit(0)).alias("actual"),
        "forecast",
    )
