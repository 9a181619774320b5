import pytest

from staypipe.cli import main
from staypipe.plans.loads_sql import HAS_COMPLETE_KEY, LATE_BOOKING_AUDIT
from staypipe.plans.weather_sql import WEATHER_DAILY_STORE
from staypipe.schemas import BOOKING_CHANGES, BOOKING_KEY
from staypipe.sources.lakehouse import Lakehouse
from staypipe.sources.table import KeyedTable, Table
from staypipe.streaming.bookings import open_warehouse_table
from staypipe.streaming.weather import matches_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.datasets import WATERMARK, booking, reading, write_dataset

HEADER = "Id,Name,Country,City,Address,Latitude,Longitude"


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command with ``tmp_path`` as the warehouse root."""
    return lambda *args: main([*args, "--root", str(tmp_path)])


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "bookings_by_city                Valid bookings per city"
        in capsys.readouterr().out
    )


def test_query_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "late_booking_audit",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), LATE_BOOKING_AUDIT, awkward_dir
    )


def test_sql_can_query_registered_views(spark, awkward_dir, capsys):
    main(["sql", "SELECT max(tablename) FROM watermarks", "--data", awkward_dir])
    assert "weather" in capsys.readouterr().out


def test_staged_bookings_are_upserted_only_after_registration(
    spark, command, awkward_dir, tmp_path, capsys
):
    command("stage", f"{awkward_dir}/bookings.parquet")
    with pytest.raises(SystemExit):
        command("upsert", "bookings")
    assert "register it" in capsys.readouterr().err

    command("register", "bookings")
    command("upsert", "bookings", "--run-start", "2024-01-21")
    command("upsert", "bookings", "--lookback-days", "3")
    warehouse = KeyedTable(spark, f"{tmp_path}/booking_warehouse", keys=BOOKING_KEY)
    first, second = (
        f"(FROM bookings WHERE date_time >= '{day}' AND {HAS_COMPLETE_KEY})"
        for day in ("1900-01-01", "2024-01-18")
    )
    expected_sql = (
        f"{second} UNION ALL FROM {first} ANTI JOIN {second} USING (id, hotel_id)"
    )
    assert_matches_sql(warehouse.read(), expected_sql, awkward_dir)


def test_refreshed_warehouse_can_be_resynced_and_queried(spark, command, tmp_path):
    source = [booking(1, srch_ci="2024-01-01"), booking(2)]
    hotel = (1, "A", "QQ", "Bay", "x", "45", "90")
    data_dir = write_dataset(
        tmp_path / "data",
        bookings=source,
        booking_warehouse=[booking(9)],
        hotels=[hotel],
    )
    command("refresh", "--data", data_dir, "--run-start", "2024-02-15")
    command("stage", f"{data_dir}/bookings.parquet")
    command("resync", "bookings")
    assert_same_rows(Lakehouse(spark, str(tmp_path)).warehouse.read(), source)
    command("query", "bookings_by_city", "--output", f"{tmp_path}/cities")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/cities"), [("Bay", 1)])


def test_hotel_files_are_loaded_once(spark, command, awkward_dir, tmp_path):
    (tmp_path / "first.csv").write_text(f"{HEADER}\n1,A,QQ,Bay,x,45,90\n")
    # The line with too few fields is a synthetic malformed record.
    (tmp_path / "later.csv").write_text(f"{HEADER}\n2,B,QQ,Bay,y,NA,NA\n3,short\n")
    for job, file in (
        ("hotels", "first.csv"),
        ("hotels", "first.csv"),
        ("deliveries", "later.csv"),
    ):
        command(
            job, f"{tmp_path}/{file}", "--gazetteer", f"{awkward_dir}/gazetteer.parquet"
        )
    assert_same_rows(
        Table(spark, f"{tmp_path}/hotels").read().select("id", "geohash"),
        [(1, "y0000"), (2, "s0000")],
    )
    assert Table(spark, f"{tmp_path}/rejected_lines").read().first()[1:] == (
        3,
        "malformed",
        "3,short",
    )


def test_hotel_glob_loads_only_new_files(spark, command, awkward_dir, tmp_path):
    for hotel_id in (1, 2):
        (tmp_path / f"{hotel_id}.csv").write_text(
            f"{HEADER}\n{hotel_id},A,QQ,Bay,x,45,90\n"
        )
        command(
            "hotels",
            f"{tmp_path}/*.csv",
            "--gazetteer",
            f"{awkward_dir}/gazetteer.parquet",
        )
    assert_same_rows(
        Table(spark, f"{tmp_path}/hotels").read().select("id"), [(1,), (2,)]
    )


def test_restarted_stream_processes_only_new_messages(spark, command, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", weather=[reading(45.0, 90.0, "2024-01-01", 3.0)]
    )
    (tmp_path / "hotels.csv").write_text(f"{HEADER}\n1,A,QQ,Bay,x,45,90\n")
    command(
        "hotels",
        f"{tmp_path}/hotels.csv",
        "--gazetteer",
        f"{data_dir}/gazetteer.parquet",
    )
    for _ in range(2):
        command("publish", f"{data_dir}/weather.parquet")
        command("stream-matches")
    matches = matches_table(spark, f"{tmp_path}/streams/matches").read()
    assert_same_rows(
        matches, [(message_id, 1, 5, "2024-01-01", 3.0) for message_id in (0, 1)]
    )


def test_streams_bookings_from_landing_directory_into_warehouse(
    spark, frame, command, tmp_path
):
    changes = [(*booking(), WATERMARK)]
    frame(changes, BOOKING_CHANGES).write.parquet(f"{tmp_path}/landing/first")
    command("stream-bookings", f"{tmp_path}/landing", "upsert")
    assert_same_rows(
        open_warehouse_table(spark, f"{tmp_path}/streams/upsert").read(), changes
    )
