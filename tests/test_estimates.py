"""Tests that compare samples and sketch-based estimates with exact results."""

import math
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from staypipe.operators import sampling
from staypipe.operators.ranges import compute_equal_count_bounds
from staypipe.plans import estimates
from staypipe.plans.bookings_sql import BOOKING_IDLE_VALIDATION
from staypipe.plans.hotels_sql import HOTEL_DIRECTORY
from staypipe.plans.terms_sql import CHECK_IN_MONTH, coordinates_in_range
from tests import plain
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import HIGHEST_ID, booking, write_dataset


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query: str, data_dir: str) -> list[tuple]:
    return run_sql(query, data_dir)[1]


def assert_near_rank(
    sorted_values: list, value: float, probability: float, tolerance: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} does not occur"
    assert (
        min_rank - rank_tolerance
        <= probability * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def approx_quarter_of(count: int):
    return pytest.approx(count / 4, abs=5 * math.sqrt(0.1875 * count))


def test_preview_returns_input_rows_up_to_limits(spark, awkward_dir):
    rows = estimates.booking_capped_preview(spark, awkward_dir).collect()
    source, target = (
        Counter(row[1:] for row in rows if row.origin == origin)
        for origin in ("source", "target")
    )
    assert source == Counter(exact("FROM bookings", awkward_dir))
    assert target.total() == 10
    assert target <= Counter(exact("FROM booking_warehouse", awkward_dir))


def test_preview_reads_across_files_until_limit_is_reached(spark, tmp_path):
    spark.range(0, 120, numPartitions=12).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert [
        len(set(sampling.preview(df, limit).collect())) for limit in (5, 50, 500)
    ] == [5, 50, 120]


def test_sample_depends_on_seed_but_not_file_splits(spark, configure, sample_dir):
    sample = Counter(estimates.booking_sample(spark, sample_dir).collect())
    population = Counter(exact("FROM bookings", sample_dir))
    assert sample <= population
    assert sample.total() == approx_quarter_of(population.total())
    configure("spark.sql.files.maxPartitionBytes", "50k")
    assert Counter(estimates.booking_sample(spark, sample_dir).collect()) == sample
    assert (
        Counter(estimates.booking_sample(spark, sample_dir, seed=1).collect()) != sample
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates_dir = write_dataset(tmp_path, bookings=[booking()] * 4000)
    assert estimates.booking_sample(spark, duplicates_dir).count() == approx_quarter_of(
        4000
    )


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    df = spark.range(0, 400, numPartitions=1).selectExpr(
        "id", "explode(sequence(1, 10)) AS day"
    )
    df.write.parquet(f"{tmp_path}/table", partitionBy=["day"])

    def collect_sample(subdir: str) -> list:
        return sorted(
            sampling.sample_rows(
                spark.read.parquet(f"{tmp_path}/{subdir}"), 0.25, 42
            ).collect()
        )

    sample = collect_sample("table")
    assert len(sample) == approx_quarter_of(4000)
    assert len({row.id for row in sample}) > 350
    assert [row.id for row in collect_sample("table/day=3")] == [
        row.id for row in sample if row.day == 3
    ]
    shutil.copytree(tmp_path / "table", tmp_path / "elsewhere")
    assert collect_sample("elsewhere") == sample


def test_sampling_rejects_non_file_sources(spark):
    with pytest.raises(AnalysisException, match="_metadata"):
        sampling.sample_rows(spark.range(10), 0.25, 42)


def test_sampled_hotels_keep_all_their_rows_and_idle_days(spark, data_dir):
    sample = estimates.booking_sample_by_hotel(spark, data_dir).collect()
    population = exact(
        f"SELECT id, hotel_id, srch_ci, idle_days, is_valid FROM ({BOOKING_IDLE_VALIDATION})",
        data_dir,
    )
    sampled_hotel_ids = {row.hotel_id for row in sample}
    assert None not in sampled_hotel_ids
    assert len(sampled_hotel_ids) == approx_quarter_of(
        len({row[1] for row in population})
    )
    assert_same_rows(sample, [row for row in population if row[1] in sampled_hotel_ids])


def assert_heavy_hitters(
    estimated_counts: dict[int, int], exact_counts: dict[int, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        hotel_id for hotel_id, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    for hotel_id, estimate in estimated_counts.items():
        assert exact_counts[hotel_id] >= 0.0005 * total
        assert abs(estimate - exact_counts[hotel_id]) <= 0.0005 * total


def test_busy_hotel_estimates_are_within_error_bounds(spark, data_dir):
    counts = exact(
        "SELECT hotel_id, count(*) FROM bookings WHERE hotel_id IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    assert_heavy_hitters(
        dict(estimates.approx_busy_hotels(spark, data_dir).collect()), dict(counts)
    )


def test_finds_busy_hotels_when_cardinality_exceeds_sketch_capacity(spark):
    bookings = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "if(id % 10 = 0, -(id % 1000), id) AS hotel_id"
    )
    counts = Counter(-(i % 1000) if i % 10 == 0 else i for i in range(200_000))
    assert_heavy_hitters(dict(sampling.find_busy_hotels(bookings).collect()), counts)


def assert_balanced_ranges(bounds, ids: list[int]) -> None:
    ranges = sorted(bounds.collect())
    assert [row.slice_no for row in ranges] == list(range(10))
    assert [row.lower_id for row in ranges] + [None] == [None] + [
        row.upper_id for row in ranges
    ]
    for slice_no, lower, upper, count in ranges:
        assert count == sum(
            (lower is None or n > lower) and (upper is None or n <= upper) for n in ids
        )
        if slice_no < 9:
            assert_near_rank(ids, upper, (slice_no + 1) / 10, 0.005)


def test_extract_bounds_are_balanced(spark, data_dir):
    ids = [
        booking_id
        for (booking_id,) in exact(
            "SELECT id FROM bookings WHERE id IS NOT NULL ORDER BY id", data_dir
        )
    ]
    assert_balanced_ranges(estimates.approx_extract_bounds(spark, data_dir), ids)


def test_extract_bounds_handle_ids_beyond_double_precision(frame):
    ids = list(range(HIGHEST_ID - 3000, HIGHEST_ID + 1))
    assert_balanced_ranges(
        compute_equal_count_bounds(
            frame([(booking_id,) for booking_id in ids], "id bigint")
        ),
        ids,
    )


def test_guests_are_deduplicated_at_every_rollup_level(spark, data_dir):
    rollup = f"""
    SELECT CASE grouping(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END,
           country, month, count(*), count(DISTINCT user_id)
    FROM (SELECT *, {CHECK_IN_MONTH} AS month FROM bookings) LEFT JOIN ({HOTEL_DIRECTORY}) USING (hotel_id)
    WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (country, month)"""
    estimated = {
        row[:4]: row.guests
        for row in estimates.approx_guests_by_country(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact(rollup, data_dir)}, rel=0.05, abs=2
    )


def test_temperature_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"SELECT lat, lng, avg_tmpr_c FROM weather WHERE {coordinates_in_range('lat', 'lng')} AND isfinite(avg_tmpr_c)"
    temps_by_cell = defaultdict(list)
    for lat, lng, temp_c in exact(f"{query} ORDER BY avg_tmpr_c", data_dir):
        temps_by_cell[plain.geohash(lat, lng)[:3]].append(temp_c)
    rows = estimates.approx_temperature_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(cell, len(temps)) for cell, temps in temps_by_cell.items()],
    )
    for cell, _, *quantiles in rows:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert_near_rank(temps_by_cell[cell], value, probability, 0.01)
