"""Tests that skew-aware joins match regular joins and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from staypipe.operators.history import version_history
from staypipe.operators.idle import validate_bookings
from staypipe.operators.skew import area_join, lookup_join, split_hot_keys
from staypipe.plans.bookings_sql import BOOKING_VERSION_HISTORY
from staypipe.schemas import BOOKINGS
from staypipe.sources.dataset import Dataset
from tests.comparison import assert_matches_sql, assert_same_rows, explain_plan
from tests.datasets import booking


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 7 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 != 0 THEN id % 300 END AS key"
    return spark.range(0, 6000, numPartitions=2).selectExpr("id", key_expr)


@pytest.fixture
def fixed_tasks(as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(400).selectExpr(
        "int(nullif(id % 200, 3)) AS key", "id AS found"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "exact copies"]
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, fixed_tasks, skewed, columns
):
    df = skewed.select(*columns)
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS found")
    assert largest_task_share(df.join(lookup_df, "key", "left")) >= 0.5
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_partition_assignment_is_independent_of_row_order(spark, fixed_tasks):
    """Partitioning must be deterministic because Spark recomputes only part of a shuffle after executor loss."""
    area_df = spark.range(1).selectExpr("'u09' AS area")
    input_dfs = [
        spark.range(*range_args, 1).selectExpr("id", "'u09' AS area")
        for range_args in ((0, 900, 1), (899, -1, -1))
    ]
    for join_fn in (
        lambda df: lookup_join(df, area_df, ["area"]),
        lambda df: area_join(df, area_df),
    ):
        asc_partitions, desc_partitions = (
            dict(join_fn(df).select("id", F.spark_partition_id()).collect())
            for df in input_dfs
        )
        assert asc_partitions == desc_partitions
        assert len(set(asc_partitions.values())) > 1


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_split_hot_keys_preserves_all_rows(as_if_large, skewed):
    regular_df, hot_df = split_hot_keys(skewed, ["key"])
    assert regular_df.filter("key = 7").isEmpty()
    assert_same_rows(regular_df.union(hot_df), skewed)


def test_area_join_distributes_skewed_duplicates_without_losing_pairs(frame):
    left_df = frame(
        [("u09", 1)] * 700 + [("u10", 2), ("zzz", 3), (None, 4)],
        "area string, hotel int",
    )
    right_df = frame(
        [("u09", 5)] * 600 + [("u10", 6), ("u10", 7), (None, 8)],
        "area string, reading int",
    )
    pairs_df = area_join(left_df, right_df)
    assert_same_rows(
        pairs_df.groupBy("hotel", "reading").count(),
        [(1, 5, 420_000), (2, 6, 1), (2, 7, 1)],
    )
    assert largest_task_share(pairs_df) < 0.3


def test_version_history_combines_periods_for_hot_id(spark, as_if_large, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    history_df = version_history(
        dataset.bookings.unionByName(dataset.booking_changes.drop("arrived_at"))
    )
    assert_matches_sql(history_df, BOOKING_VERSION_HISTORY, awkward_dir)


def test_validate_bookings_shuffles_once_without_skew(spark, as_if_large):
    bookings_df = spark.range(3000).selectExpr(
        "id", "id % 1000 AS hotel_id", "concat('2024-01-', id DIV 1000, 5) srch_ci"
    )
    validated_df = validate_bookings(bookings_df)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", explain_plan(validated_df), re.MULTILINE))
        == 1
    )
    assert_same_rows(
        validated_df.groupBy("idle_days", "is_valid").count(),
        [(0, False, 1000), (10, True, 2000)],
    )


def test_validate_bookings_distributes_hot_key_across_partitions(fixed_tasks, skewed):
    validated_df = validate_bookings(
        skewed.selectExpr("id", "key AS hotel_id", "'2024-01-05' AS srch_ci")
    )
    assert validated_df.count() == 6000
    assert largest_task_share(validated_df) < 0.25


def test_idle_days_match_for_hot_and_regular_keys(frame, as_if_large):
    # Synthetic cases: exact duplicates, two versions of an id, a null id and unparseable check-in dates.
    cases = [
        (1, "2024-01-01", "a", 2, [0]),
        (2, "2024-01-05", "b", 1, [0]),
        (2, "2024-01-05", "a", 3, [4, 0]),
        (3, "2024-01-06", "a", 1, [0]),
        (None, "2024-01-06", "a", 1, [1]),
        (4, "2024-02-20", None, 1, [45]),
        (5, "unknown", "a", 2, [0]),
        (6, None, "a", 1, [0]),
    ]
    rows = [booking(1, hotel_id=7, srch_ci="2024-01-01", guest_note="a")] * 1000
    expected = []
    for hotel_id in (7, 8, None):
        for booking_id, check_in, note, num_copies, gaps in cases:
            rows += [
                booking(
                    booking_id, hotel_id=hotel_id, srch_ci=check_in, guest_note=note
                )
            ] * num_copies
            expected += [(hotel_id, booking_id, note, gap, gap == 4) for gap in gaps]
    validated_df = validate_bookings(frame(rows, BOOKINGS))
    assert_same_rows(
        validated_df.select("hotel_id", "id", "guest_note", "idle_days", "is_valid"),
        expected,
    )
