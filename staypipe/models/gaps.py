"""Impute missing daily temperatures for each weather point.

A point's anomaly (its deviation from its own mean) is modeled as an AR(1) process that decays by a constant
factor per day. The factor is estimated from consecutive days across all points. The imputed value is the
expected value given the readings on either side: close to their average in a short gap, and reverting to
the point's mean in the middle of a long one.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import explode_date_range
from staypipe.functions.numbers import finite_or_null
from staypipe.operators.weather import POINT_KEY, POINT_DAY_KEY
from staypipe.scratch import materialize


def _with_lagged_anomalies(daily_df: DataFrame) -> DataFrame:
    """Return each reading with its point's ``mean_c``, its anomaly ``after`` and the previous anomaly ``before``."""
    point_window = Window.partitionBy(*POINT_KEY)
    ordered_window = point_window.orderBy("reading_date")
    mean = F.avg("avg_tmpr_c").over(point_window)
    return daily_df.select(
        *POINT_KEY,
        F.lag("reading_date").over(ordered_window).alias("start"),
        F.col("reading_date").alias("end"),
        mean.alias("mean_c"),
        (F.lag("avg_tmpr_c").over(ordered_window) - mean).alias("before"),
        (F.col("avg_tmpr_c") - mean).alias("after"),
        "avg_tmpr_c",
    ).withColumn("span", F.datediff("end", "start"))


def _estimate_autocorrelation(anomalies_df: DataFrame) -> float:
    """Estimate the lag-1 autocorrelation of the daily anomalies.

    Uses how often anomalies on consecutive days have the same sign, which is more robust to outliers than
    the Pearson correlation.
    """
    sign_agreement = (
        anomalies_df.filter(F.col("span") == 1)
        .agg(F.avg(F.sign("before") * F.sign("after")))
        .first()[0]
    )
    if sign_agreement is None or math.isnan(sign_agreement):
        return 0.5
    return min(max(math.sin(math.pi / 2 * sign_agreement), 0.01), 0.99)


def fill_gaps(daily_df: DataFrame) -> DataFrame:
    """Return (lat, lng, reading_date, predicted_c) for every missing day between a point's first and last readings."""
    anomalies_df = _with_lagged_anomalies(daily_df)
    autocorrelation = _estimate_autocorrelation(anomalies_df)

    def compute_weight(distance_days: Column) -> Column:
        span = F.col("span")
        numerator = F.pow(autocorrelation, distance_days) - F.pow(
            autocorrelation, 2 * span - distance_days
        )
        return numerator / (1 - F.pow(autocorrelation, 2 * span))

    estimate = (
        F.col("mean_c")
        + compute_weight(F.datediff("reading_date", "start")) * F.col("before")
        + compute_weight(F.datediff("end", "reading_date")) * F.col("after")
    )
    return (
        explode_date_range(
            anomalies_df.filter(F.col("span") > 1),
            "reading_date",
            F.date_add("start", 1),
            F.date_sub("end", 1),
        )
        .withColumn("estimate", estimate)
        .select(
            *POINT_DAY_KEY,
            F.coalesce(finite_or_null("estimate"), "avg_tmpr_c").alias("predicted_c"),
        )
    )


def backtest_gap_fill(
    daily_df: DataFrame, held_out_days: Collection[int] = (10, 20)
) -> DataFrame:
    """Run ``fill_gaps`` with the given days of the month held out, and join their readings back as ``actual_c``."""
    readings_df = materialize(daily_df.select(*POINT_DAY_KEY, "avg_tmpr_c"))
    is_held_out = F.dayofmonth("reading_date").isin(list(held_out_days))
    estimates_df = fill_gaps(readings_df.filter(~is_held_out))
    return estimates_df.join(
        readings_df.filter(is_held_out), list(POINT_DAY_KEY), "left"
    ).select(*POINT_DAY_KEY, F.col("avg_tmpr_c").alias("actual_c"), "predicted_c")
