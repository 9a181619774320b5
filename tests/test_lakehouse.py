"""Tests for consecutive runs against the same lakehouse. Hotels, readings and malformed input are synthetic."""

import dataclasses
import re
from datetime import datetime, timedelta

import pytest

from staypipe.cli import main
from staypipe.jobs.lakehouse import LakehouseRun
from staypipe.plans.lakehouse_sql import LAKEHOUSE_FULL_RUN
from staypipe.plans.stays_sql import PREFERENCE_COUNTS
from staypipe.schemas import BOOKINGS, HOTEL_TABLE, READINGS, WEATHER
from staypipe.sources.dataset import Dataset
from staypipe.sources.files import AVRO, Files
from staypipe.sources.lakehouse import Lakehouse
from staypipe.sources.table import Table
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    recorded_plans,
)
from tests.datasets import body, booking, reading, write_dataset

HEADER = "Id,Name,Country,City,Address,Latitude,Longitude"
NIGHTLY_RUN_STARTS = [
    datetime(2024, 2, 15) + timedelta(days=offset) for offset in range(4)
]
BOOKINGS_WITH_GAP = [booking(1, srch_ci="2024-01-01"), booking(2, srch_ci="2024-01-10")]


def test_incremental_runs_ingest_only_new_files(spark, frame, tmp_path, capsys):
    landing_dir = tmp_path / "landing place"
    root = str(tmp_path / "root")
    frame(BOOKINGS_WITH_GAP, BOOKINGS).write.format(AVRO).save(
        f"{landing_dir}/bookings"
    )
    readings = [reading(45.0, 90.0, "2024-01-01", temp_c) for temp_c in (3.0, -1.0)]
    frame(readings, WEATHER).write.parquet(
        f"{landing_dir}/weather", partitionBy=["year", "month", "day"]
    )
    (landing_dir / "first.csv").write_text(f"{HEADER}\n1,A,QQ,Bay,x,NA,NA\n")
    dataset = Dataset(
        spark,
        write_dataset(tmp_path / "data"),
        booking_files=Files(f"{landing_dir}/bookings/*.avro", "avro"),
        hotel_files=Files(f"{landing_dir}/*.csv", "csv"),
        weather_files=Files(f"{landing_dir}/weather/year=2024/*"),
    )

    def run_pipeline(run_start: datetime) -> tuple[int, ...]:
        inputs = dataclasses.replace(dataset)
        pipeline = LakehouseRun(
            inputs,
            root,
            run_start,
            geocoder=lambda address: (45.0, 90.0),
            keep_pairs=True,
        )
        audit = dict(pipeline.run().collect())
        assert (audit["hotel_weather"], audit["warm_stays"]) == (
            pipeline.store.matches.count(),
            pipeline.store.stays.count(),
        )
        assert audit["weather_decoded"] == pipeline.store.topic.read().count() == 2
        return audit["hotels_clean"], audit["hotel_weather"], audit["warm_stays"]

    assert (
        run_pipeline(NIGHTLY_RUN_STARTS[0])
        == run_pipeline(NIGHTLY_RUN_STARTS[1])
        == (1, 2, 1)
    )
    (landing_dir / "second.csv").write_text(f"{HEADER}\n7,B,QQ,Cove,y,45,90\n")
    assert run_pipeline(NIGHTLY_RUN_STARTS[2]) == (2, 4, 1)
    stays_df = Lakehouse(spark, root).stays.read()
    assert_same_rows(
        stays_df.select("booking_id", "idle_days", "name", "precision", "year"),
        [(2, 9, "A", 5, 2024)],
    )

    main(
        ["query", "bookings_by_city", "--root", root, "--output", f"{tmp_path}/cities"]
    )
    assert spark.read.parquet(f"{tmp_path}/cities").columns == ["city", "booking_count"]
    main(["sql", "SELECT concat(max(city), count(*)) FROM matches", "--root", root])
    assert "Cove4" in capsys.readouterr().out


def test_full_run_avoids_rescanning_source_files(
    spark, awkward_dir, as_if_large, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    dataset.bookings.write.format(AVRO).save(f"{landing_dir}/bookings")
    dataset.weather.write.parquet(f"{landing_dir}/weather")
    sources = {
        "booking_files": Files(f"{landing_dir}/bookings", "avro"),
        "weather_files": Files(f"{landing_dir}/weather"),
    }
    pipeline = LakehouseRun(
        Dataset(spark, awkward_dir, **sources),
        f"{tmp_path}/root",
        NIGHTLY_RUN_STARTS[0],
        keep_pairs=True,
    )
    with recorded_plans(spark) as plans:
        audit_df = pipeline.run()

    def count_plans_with(text: str) -> int:
        return sum(text in plan for plan in plans)

    # Bookings are scanned for staging and a row count check. Readings are counted, joined, and aggregated for reports.
    assert [
        count_plans_with(path)
        for path in ("landing/bookings", "landing/weather", "/weather_readings/")
    ] == [2, 1, 3]
    # Join tile sizes are computed once for the matches and once for the stays.
    assert count_plans_with("is_left") == 2
    assert_matches_sql(audit_df, LAKEHOUSE_FULL_RUN, awkward_dir)
    assert_matches_sql(
        pipeline.store.table("preference_counts").read(), PREFERENCE_COUNTS, awkward_dir
    )
    counts = dict(audit_df.collect())
    assert (pipeline.store.matches.count(), pipeline.store.stays.count()) == (
        counts["hotel_weather"],
        counts["warm_stays"],
    )


def test_reading_stays_after_full_run_does_not_shuffle(spark, configure, tmp_path):
    hotels = [(1, "A", "QQ", "Bay", "x", "45", "90")]
    weather = [reading(45.0, 90.0, "2024-01-01", 3.0)] * 2
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "data",
            bookings=BOOKINGS_WITH_GAP,
            hotels=hotels,
            weather=weather,
        ),
    )
    pipeline = LakehouseRun(
        dataset, f"{tmp_path}/root", NIGHTLY_RUN_STARTS[0], keep_pairs=True
    )
    pipeline.run()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stays_df = pipeline.store.stays.read()
    assert_same_rows(
        stays_df.select("booking_id", "name", "avg_tmpr_c"), [(2, "A", 3.0)] * 2
    )
    assert not re.search(r"\bExchange\b", explain_plan(stays_df))
