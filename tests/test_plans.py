"""Physical plan checks that catch performance problems too small to notice on test data."""

import re

import pytest

from staypipe.operators.skew import lookup_join
from staypipe.plans import bookings, loads, stays, weather
from tests.comparison import explain_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_watermark_filter_is_pushed_down(spark, awkward_dir):
    plan = explain_plan(loads.target_remainder(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_time", plan)


def test_valid_booking_count_prunes_scan_to_two_columns(spark, awkward_dir):
    plan = explain_plan(bookings.bookings_by_country(spark, awkward_dir))
    assert "ReadSchema: struct<hotel_id:bigint,srch_ci:string>" in plan
    assert "guest_note" not in plan


def test_each_date_is_parsed_once(spark, awkward_dir):
    assert (
        explain_plan(bookings.hotel_vacancy_spells(spark, awkward_dir)).count("RLIKE")
        == 2
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (bookings.booking_stay_bands, 0),
        (weather.weather_topic_ingest, 0),
        (loads.source_warehouse_diff, 1),
    ],
)
def test_shuffle_count(spark, awkward_dir, query, expected):
    assert count_shuffles(explain_plan(query(spark, awkward_dir))) == expected


@pytest.mark.parametrize(
    "query", [stays.warm_stay_report, stays.stay_weather, stays.checkin_latest_weather]
)
def test_weather_matching_uses_equi_joins_without_python_udfs(
    spark, as_if_large, awkward_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        explain_plan(query(spark, awkward_dir)),
    )


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame collected while a query is being built."""
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(explain_plan(df)) or original_collect(df),
    )
    return plans


@pytest.mark.parametrize("query", [stays.stay_weather, stays.checkin_latest_weather])
def test_bookings_are_joined_to_hotels_once(
    spark, as_if_large, awkward_dir, collected_plans, query
):
    assert "_salt" in explain_plan(query(spark, awkward_dir))
    assert not [
        plan
        for plan in collected_plans
        if "bookings.parquet" in plan and "_salt" in plan
    ]


@pytest.mark.parametrize("query", [stays.hotel_weather_match, stays.warm_stay_report])
def test_weather_archive_is_scanned_only_to_materialize_nearby_readings(
    spark, awkward_dir, collected_plans, query
):
    final_plan = explain_plan(query(spark, awkward_dir))
    assert not [
        plan for plan in (*collected_plans, final_plan) if "weather.parquet" in plan
    ]


def test_lookup_join_sorts_only_hot_key_rows(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "8")
    lookup_df = spark.range(3000).selectExpr("id AS key")

    def find_joins_under_wide_sorts(hot_key: str) -> list[str]:
        df = spark.range(6000).selectExpr(
            f"if(id % 2 = 0, {hot_key}, id) AS key", "string(id) AS note"
        )
        plan = (
            lookup_join(df, lookup_df, ["key"])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        return re.findall(r"Sort \[[^\]]*note.*?Join (\w+)", plan, re.DOTALL)

    assert find_joins_under_wide_sorts("NULL") == []
    assert find_joins_under_wide_sorts("7") == ["Inner"]
