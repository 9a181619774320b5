"""Classifiers that predict a booking's stay band and whether it includes children.

Both are logistic regressions on a few low-cardinality categorical features and a target encoding of the hotel.
The encoding is discretized, so the number of feature combinations is bounded. Spark counts the bookings per
combination, and the optimizer iterates over those counts, so its cost does not grow with the data.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.functions.dates import timestamp_literal
from staypipe.functions.numbers import sum_or_zero
from staypipe.functions.stays import ERRONEOUS_LABEL, STAY_BANDS, stay_duration
from staypipe.operators.skew import lookup_join
from staypipe.scratch import materialize

# Pseudo-count of bookings used to smooth each hotel's class distribution toward the global prior.
_PRIOR_BOOKINGS = 4


class Category(NamedTuple):
    """A categorical feature or target whose SQL expression ``value`` is null or an integer from 0 to ``levels - 1``."""

    name: str
    levels: int
    value: str


_BAND_INDEX_CASES = " ".join(
    f"WHEN {band.condition} THEN {index}" for index, band in enumerate(STAY_BANDS)
)

_PACKAGE = Category("package", 2, "int(is_package >= 1)")
_ADULTS = Category("adults", 3, "int(srch_adults_cnt >= 2) + int(srch_adults_cnt >= 3)")
_CHILDREN = Category(
    "children",
    2,
    "CASE WHEN srch_children_cnt >= 0 THEN int(srch_children_cnt > 0) END",
)
_BAND = Category("band", len(STAY_BANDS), f"CASE {_BAND_INDEX_CASES} END")


def _hotel_target_encoding(priors: Sequence[float], leave_out: str = "NULL") -> Column:
    """Return each class's log lift at the hotel over its global prior, discretized in steps of 0.25.

    A training row's own label, ``leave_out``, is excluded (leave-one-out) to prevent target leakage.
    Hotels without counts fall back to the global prior.
    """
    counts = [
        f"coalesce(hotel_{label} - int({leave_out} <=> {label}), 0)"
        for label in range(len(priors))
    ]
    total = f"({' + '.join(counts)} + {_PRIOR_BOOKINGS})"
    lifts = (
        f"({count} / {prior}D + {_PRIOR_BOOKINGS}) / {total}"
        for count, prior in zip(counts, priors)
    )
    return F.array(
        *(
            F.expr(f"int(greatest(least(rint(ln({lift}) * 4), 8), -8))")
            for lift in lifts
        )
    )


def _with_features(df: DataFrame, features: Sequence[Category]) -> DataFrame:
    one_hot_sql = ", ".join(
        f"int({name} <=> {level})"
        for name, levels, _ in features
        for level in range(levels)
    )
    feature_array = F.expr(f"CAST(concat(array({one_hot_sql}), mix) AS array<double>)")
    return df.withColumn("features", array_to_vector(feature_array))


def _fit(counts_df: DataFrame, features: Sequence[Category]) -> LogisticRegressionModel:
    """Fit a model of ``outcome`` on rows that each represent ``count`` bookings with the same features and encoding."""
    group_cols = ["outcome", *(feature.name for feature in features), "mix"]
    weighted_df = counts_df.groupBy(*group_cols).agg(F.sum("count").alias("bookings"))
    # Sort so that the optimizer sums its terms in a deterministic order.
    train_df = _with_features(
        materialize(weighted_df.sortWithinPartitions(*group_cols)), features
    )
    estimator = LogisticRegression(
        labelCol="outcome", weightCol="bookings", regParam=0.003, maxIter=25, tol=1e-4
    )
    return estimator.fit(train_df)


def _predict(
    bookings: DataFrame,
    cutoff: datetime,
    target: Category,
    features: Sequence[Category],
) -> DataFrame:
    """Train a model of ``target`` on the distinct bookings before ``cutoff`` and score those at or after it.

    Returns id, hotel_id, date_time, the true label ``outcome`` and the array of class probabilities ``chances``.
    """
    booking_cols = ["id", "hotel_id", "date_time"]
    feature_cols = [feature.name for feature in features]
    exprs = [
        f"{target.value} AS outcome",
        *(f"{value} AS {name}" for name, _, value in features),
    ]
    stays_df = (
        bookings.dropna(subset="date_time")
        .distinct()
        .withColumn("stay_duration", stay_duration())
    )
    features_df = materialize(stays_df.selectExpr(*booking_cols, *exprs))
    is_before_cutoff = F.col("date_time") < timestamp_literal(cutoff)
    train_df = features_df.filter(is_before_cutoff).dropna(subset="outcome")
    test_df = features_df.filter(~is_before_cutoff)
    counts_df = materialize(
        train_df.groupBy("hotel_id", "outcome", *feature_cols).count()
    )

    count_aggs = [
        sum_or_zero(F.expr(f"if(outcome = {n}, count, 0)")).alias(f"hotel_{n}")
        for n in range(target.levels)
    ]
    class_totals = counts_df.agg(*count_aggs).first()
    priors = [
        (total + 1) / (sum(class_totals) + target.levels) for total in class_totals
    ]
    if sum(total > 0 for total in class_totals) < 2:
        return test_df.select(*booking_cols, "outcome", F.lit(priors).alias("chances"))

    hotel_counts_df = counts_df.groupBy("hotel_id").agg(*count_aggs)
    model = _fit(
        counts_df.join(hotel_counts_df, "hotel_id", "left").withColumn(
            "mix", _hotel_target_encoding(priors, "outcome")
        ),
        features,
    )
    encoded_test_df = lookup_join(test_df, hotel_counts_df, ["hotel_id"]).withColumn(
        "mix", _hotel_target_encoding(priors)
    )
    predictions_df = model.transform(_with_features(encoded_test_df, features))
    return predictions_df.select(
        *booking_cols, "outcome", vector_to_array("probability").alias("chances")
    )


def predict_stay_bands(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted band of each distinct booking from ``cutoff`` on. Check-out is not a feature."""
    labels = F.lit([band.label for band in STAY_BANDS])
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return _predict(bookings, cutoff, _BAND, [_PACKAGE, _ADULTS, _CHILDREN]).select(
        "id",
        "hotel_id",
        "date_time",
        F.coalesce(F.get(labels, "outcome"), F.lit(ERRONEOUS_LABEL)).alias(
            "actual_band"
        ),
        F.element_at(labels, argmax_position).alias("predicted_band"),
    )


def predict_children(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the probability of children for each distinct booking from ``cutoff`` on. Child count is not a feature."""
    return _predict(bookings, cutoff, _CHILDREN, [_PACKAGE, _ADULTS, _BAND]).selectExpr(
        "id",
        "hotel_id",
        "date_time",
        "outcome = 1 AS has_children",
        "chances[1] AS probability",
    )
