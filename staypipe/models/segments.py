"""Segment hotels using k-means on their stay band distribution and share of family stays."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.concurrency import run_concurrently
from staypipe.functions.stays import STAY_BANDS, has_children
from staypipe.operators.bookings import band_counts, plausible_stays
from staypipe.scratch import materialize

_STAY_CATEGORIES = (*(band.name for band in STAY_BANDS), "family")


def stay_shares(bookings: DataFrame, min_stays: int = 10) -> DataFrame:
    """Return the share of each band and of family stays, per hotel with at least ``min_stays`` plausible stays."""
    counts_df = (
        plausible_stays(bookings.filter(F.col("hotel_id").isNotNull()))
        .groupBy("hotel_id")
        .agg(
            *band_counts(),
            F.count_if(has_children()).alias("family_stays"),
            F.count("*").alias("stays"),
        )
        .filter(F.col("stays") >= min_stays)
    )
    share_cols = (
        (F.col(f"{category}_stays") / F.col("stays")).alias(f"{category}_share")
        for category in _STAY_CATEGORIES
    )
    return counts_df.select("hotel_id", *share_cols)


def segment_hotels(
    bookings: DataFrame, num_segments: int = 4, num_runs: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``stay_shares`` with each hotel's ``segment``, using the lowest-cost of ``num_runs`` k-means runs."""
    shares_df = materialize(stay_shares(bookings).sortWithinPartitions("hotel_id"))
    if shares_df.isEmpty():
        return shares_df.withColumn("segment", F.lit(0))
    features_df = shares_df.withColumn(
        "features",
        array_to_vector(
            F.array(*(f"{category}_share" for category in _STAY_CATEGORIES))
        ),
    )
    estimators = (
        KMeans(k=num_segments, seed=seed + run, predictionCol="segment")
        for run in range(num_runs)
    )
    models = run_concurrently(
        bookings.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
