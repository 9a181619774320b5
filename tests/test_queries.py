"""Tests comparing each named query that has an exact result with its DuckDB reference SQL."""

import importlib
import importlib.util
import re
from pathlib import Path

import pytest

from staypipe.plans.catalog import Query, named_queries
from tests.comparison import assert_matches_sql

QUERIES = named_queries()


def _get_reference_sql(query: Query) -> str | None:
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := _get_reference_sql(query))
}

MAIN_FLOW = [
    "booking_incremental_upsert",
    "hotel_clean_load",
    "weather_topic_ingest",
    "hotel_weather_match",
    "booking_idle_validation",
    "bookings_by_city",
    "warm_stay_report",
    "top_hotel_preference",
    "stay_weather",
]
OTHER_QUERIES = [
    pytest.param(name, marks=pytest.mark.thorough)
    for name in REFERENCE_SQL
    if name not in MAIN_FLOW
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_in_dst_time_zone(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", MAIN_FLOW + OTHER_QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", MAIN_FLOW + OTHER_QUERIES)
def test_matches_sql_on_large_table_code_paths(spark, as_if_large, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_null_rows(spark, blank_dir, name):
    assert_query_matches_sql(spark, name, blank_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_estimates_handle_empty_tables(spark, empty_dir, name):
    expected = [("all", None, None, 0, 0)] if name == "approx_guests_by_country" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected


def test_every_query_is_documented():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", catalog, re.MULTILINE)) == QUERIES.keys()
