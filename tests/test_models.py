"""Tests that the models beat naive baselines on holdout data, avoid target leakage, and handle edge cases."""

import math
import shutil
from datetime import date, timedelta

import pandas as pd
import pytest

from staypipe.functions.stays import ERRONEOUS_LABEL, STAY_BANDS
from staypipe.models.forecast import forecast_check_ins
from staypipe.plans import estimates
from staypipe.plans.terms_sql import CHECK_IN, NIGHTS, stay_band
from staypipe.plans.weather_sql import WEATHER_DAILY_STORE
from staypipe.schemas import BOOKINGS
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, write_sql
from tests.datasets import booking

HOLDOUT_FILTER = "date_time >= '2024-01-20'"
SCORED = f"(SELECT DISTINCT * FROM bookings WHERE {HOLDOUT_FILTER})"
TRAINING_DAYS = f"(FROM ({WEATHER_DAILY_STORE}) WHERE day NOT IN (10, 20))"


def root_mean_square(errors) -> float:
    return math.sqrt((pd.Series(errors) ** 2).mean())


@pytest.fixture
def altered(awkward_dir, tmp_path):
    """Return a factory that copies the edge-case dataset, replacing one table with the result of a SQL query."""

    def copy_dataset(table: str, sql: str) -> str:
        data_dir = shutil.copytree(
            awkward_dir,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(f"{table}.parquet"),
        )
        write_sql(sql, awkward_dir, data_dir / f"{table}.parquet")
        return str(data_dir)

    return copy_dataset


def test_stay_band_model_beats_majority_class_baseline(spark, sample_dir):
    labeled_pdf = (
        estimates.stay_band_model(spark, sample_dir)
        .toPandas()
        .query(f"actual_band != '{ERRONEOUS_LABEL}'")
    )
    baseline_accuracy = labeled_pdf.actual_band.value_counts(normalize=True).max()
    assert (
        labeled_pdf.actual_band == labeled_pdf.predicted_band
    ).mean() > baseline_accuracy + 0.15


def test_stay_band_model_has_no_target_leakage(spark, awkward_dir, altered):
    predictions_df = estimates.stay_band_model(spark, awkward_dir)
    expected_sql = f"SELECT id, hotel_id, date_time, {stay_band(NIGHTS)} AS actual_band FROM {SCORED}"
    assert_matches_sql(predictions_df.drop("predicted_band"), expected_sql, awkward_dir)
    predictions = set(predictions_df.drop("actual_band").collect())
    assert {row.predicted_band for row in predictions} <= {
        band.label for band in STAY_BANDS
    }
    masked_dir = altered(
        "bookings",
        f"SELECT * REPLACE (if({HOLDOUT_FILTER}, NULL, srch_co) AS srch_co) FROM bookings",
    )
    assert (
        set(estimates.stay_band_model(spark, masked_dir).drop("actual_band").collect())
        == predictions
    )


def test_children_flag_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    labeled_pdf = (
        estimates.children_flag_model(spark, sample_dir)
        .dropna(subset="has_children")
        .toPandas()
    )
    n_pos = labeled_pdf.has_children.sum()
    n_neg = (~labeled_pdf.has_children).sum()
    concordant_pairs = (
        labeled_pdf.probability.rank()[labeled_pdf.has_children].sum()
        - n_pos * (n_pos + 1) / 2
    )
    assert concordant_pairs / (n_pos * n_neg) > 0.73
    assert labeled_pdf.probability.mean() == pytest.approx(
        labeled_pdf.has_children.mean(), abs=0.03
    )


def test_children_flag_model_has_no_target_leakage(spark, awkward_dir, altered):
    predictions_df = estimates.children_flag_model(spark, awkward_dir)
    label_expr = "CASE WHEN srch_children_cnt >= 0 THEN srch_children_cnt > 0 END AS has_children"
    expected_sql = f"SELECT id, hotel_id, date_time, {label_expr} FROM {SCORED}"
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, awkward_dir)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())
    flip_expr = f"if({HOLDOUT_FILTER}, 1 - srch_children_cnt, srch_children_cnt) AS srch_children_cnt"
    perturbed_df = estimates.children_flag_model(
        spark, altered("bookings", f"SELECT * REPLACE ({flip_expr}) FROM bookings")
    )
    assert_same_rows(
        perturbed_df.drop("has_children"), predictions_df.drop("has_children")
    )


def test_temperature_gap_model_beats_location_mean_baseline(spark, sample_dir):
    _, means = run_sql(
        f"SELECT lat, lng, avg(avg_tmpr_c) FROM {TRAINING_DAYS} GROUP BY ALL",
        sample_dir,
    )
    mean_by_location = {(lat, lng): mean for lat, lng, mean in means}
    rows = estimates.temperature_gap_model(spark, sample_dir).dropna().collect()
    baseline_rmse = root_mean_square(
        [row.actual_c - mean_by_location[row[:2]] for row in rows]
    )
    assert (
        root_mean_square([row.actual_c - row.predicted_c for row in rows])
        < 0.7 * baseline_rmse
    )


def test_temperature_gap_model_imputes_all_gaps_without_target_leakage(
    spark, awkward_dir, altered
):
    expected_sql = f"""
    SELECT lat, lng, reading_date, avg_tmpr_c AS actual_c FROM (
        SELECT lat, lng, CAST(unnest(range(min(reading_date), max(reading_date), INTERVAL 1 DAY)) AS DATE) reading_date
        FROM {TRAINING_DAYS} GROUP BY lat, lng
    ) ANTI JOIN {TRAINING_DAYS} USING (lat, lng, reading_date)
    LEFT JOIN ({WEATHER_DAILY_STORE}) USING (lat, lng, reading_date)"""
    imputed_df = estimates.temperature_gap_model(spark, awkward_dir)
    assert_matches_sql(imputed_df.drop("predicted_c"), expected_sql, awkward_dir)
    assert all(math.isfinite(row.predicted_c) for row in imputed_df.collect())
    shift_expr = (
        "avg_tmpr_c + if(right(wthr_date, 2) IN ('10', '20'), 50, 0) AS avg_tmpr_c"
    )
    perturbed_df = estimates.temperature_gap_model(
        spark, altered("weather", f"SELECT * REPLACE ({shift_expr}) FROM weather")
    )
    assert_same_rows(perturbed_df.drop("actual_c"), imputed_df.drop("actual_c"))


def test_hotel_segments_explain_most_variance(spark, sample_dir):
    hotels_pdf = estimates.hotel_segments(spark, sample_dir).toPandas()
    shares_pdf = hotels_pdf.filter(like="_share")
    within_sse = (
        ((shares_pdf - shares_pdf.groupby(hotels_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(hotels_pdf.segment) == {0, 1, 2, 3}
    assert within_sse < 0.3 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()


def test_hotel_segments_cover_hotels_with_at_least_ten_valid_stays(spark, awkward_dir):
    band_exprs = ", ".join(
        f"avg(CAST({band.condition} AS INTEGER)) AS {band.name}_share"
        for band in STAY_BANDS
    )
    expected_sql = f"""
    SELECT hotel_id, {band_exprs}, avg(if(srch_children_cnt > 0, 1, 0)) AS family_share
    FROM (SELECT *, {NIGHTS} AS stay_duration FROM bookings)
    WHERE hotel_id IS NOT NULL AND stay_duration BETWEEN 1 AND 29 GROUP BY hotel_id HAVING count(*) >= 10"""
    assert_matches_sql(
        estimates.hotel_segments(spark, awkward_dir).drop("segment"),
        expected_sql,
        awkward_dir,
    )


def test_forecast_beats_hotel_daily_mean_baseline(spark, sample_dir):
    lookback_filter = f"{CHECK_IN} BETWEEN '2023-12-07' AND '2024-01-31'"
    mean_by_hotel = dict(
        run_sql(
            f"SELECT hotel_id, count(*) / 56 FROM bookings WHERE {lookback_filter} GROUP BY ALL",
            sample_dir,
        )[1]
    )
    rows = estimates.checkin_forecast(spark, sample_dir).collect()
    baseline_rmse = root_mean_square(
        [row.actual - mean_by_hotel.get(row.hotel_id, 0) for row in rows]
    )
    assert (
        root_mean_square([row.actual - row.forecast for row in rows])
        < 0.9 * baseline_rmse
    )


def test_forecast_trains_on_all_check_ins(frame):
    start_date = date(2024, 2, 1)
    daily_bookings = [
        booking(srch_ci=str(start_date - timedelta(days=offset)))
        for offset in range(1, 57)
    ]
    forecast_df = forecast_check_ins(
        frame(daily_bookings + daily_bookings[:1] * 2000, BOOKINGS), start_date
    )
    assert sum(row.forecast for row in forecast_df.collect()) == pytest.approx(
        2056 * 14 / 56
    )


def test_forecast_has_no_target_leakage(spark, awkward_dir, altered):
    expected_sql = f"""
    SELECT hotel_id, check_in, count(booked) AS actual FROM (
        SELECT hotel_id, DATE '2024-02-01' + CAST(unnest(range(14)) AS INTEGER) AS check_in
        FROM (SELECT DISTINCT hotel_id FROM bookings WHERE hotel_id IS NOT NULL AND {CHECK_IN} < '2024-02-01')
    ) LEFT JOIN (SELECT hotel_id, {CHECK_IN} AS check_in, 1 AS booked FROM bookings) USING (hotel_id, check_in)
    GROUP BY ALL"""
    forecast_df = estimates.checkin_forecast(spark, awkward_dir)
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, awkward_dir)
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())
    no_holdout_df = estimates.checkin_forecast(
        spark, altered("bookings", f"FROM bookings WHERE {CHECK_IN} < '2024-02-01'")
    )
    assert_same_rows(no_holdout_df.drop("actual"), forecast_df.drop("actual"))
