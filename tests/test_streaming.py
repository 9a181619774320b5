"""Test streaming job recovery from a crash between batch write and commit, with input replayed in reverse order."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staypipe.plans import streams_sql
from staypipe.plans.hotels import materialize_directory
from staypipe.plans.weather_sql import DECODED_MESSAGES
from staypipe.schemas import BOOKING_CHANGES, BOOKINGS, MESSAGES, WEATHER
from staypipe.session import shuffle_partitions
from staypipe.sources.dataset import Dataset
from staypipe.sources.table import Table
from staypipe.streaming import bookings, check_ins, warm_stays, weather
from staypipe.streaming.replay import StreamReplay
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    recorded_plans,
)
from tests.datasets import HIGHEST_ID, LOWEST_ID, body, booking, reading

DIRECTORY_SCHEMA = "hotel_id bigint, located boolean, geohash string"
EARLY = datetime(2024, 1, 11)
LATE = datetime(2024, 1, 12)
MESSAGE = (1, 0, EARLY, body(reading(45.0, 90.0, "2024-01-10", 3.0)))


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def replay(spark):
    return StreamReplay(spark, batches=2)


@pytest.fixture
def messages(data, replay):
    return replay.stream("messages", data.weather_messages, "enqueued_time")


@pytest.fixture
def changes(data, replay):
    """Stream booking changes batched by event time, which splits each delivery across batches."""
    return replay.stream("changes", data.booking_changes, "date_time")


@pytest.fixture
def run_with_crash(replay, monkeypatch):
    """Return a runner that crashes a job once its second batch is published to ``crash_table``, then restarts it."""

    def run(job, crash_table):
        original_append = Table.append

        def append_and_crash(table, rows, label=None):
            appended_df = original_append(table, rows, label)
            if Path(table.path).name == crash_table:
                raise InterruptedError
            return appended_df

        replay.feed(job, [1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "append", append_and_crash)
            replay.feed(job, [0])
        replay.feed(job, [0])
        return job.table.read()

    return run


@pytest.mark.parametrize(
    ("track", "table", "statement"),
    [
        pytest.param(
            weather.track_latest,
            "latest",
            streams_sql.STREAM_WEATHER_LATEST,
            id="latest",
        ),
        pytest.param(
            weather.track_cell_days,
            "cell_days",
            streams_sql.STREAM_CELL_DAILY_TEMPERATURE,
            id="cell days",
        ),
        pytest.param(
            weather.track_health, "health", streams_sql.STREAM_TOPIC_HEALTH, id="health"
        ),
        pytest.param(
            weather.track_sessions,
            "sessions",
            streams_sql.STREAM_POINT_SESSIONS,
            id="sessions",
        ),
    ],
)
def test_weather_aggregates_match_sql_after_crash(
    data, replay, messages, run_with_crash, track, table, statement
):
    assert_matches_sql(
        run_with_crash(track(messages, replay.folder), table), statement, data.folder
    )


def test_ingest_writes_readings_and_malformed_messages_exactly_once(
    data, replay, messages, run_with_crash
):
    job = weather.ingest_readings(messages, replay.folder)
    assert_matches_sql(
        run_with_crash(job, "quarantine"),
        streams_sql.STREAM_WEATHER_INGEST,
        data.folder,
    )
    malformed_sql = f"SELECT message_id, body FROM ({DECODED_MESSAGES}) WHERE malformed"
    assert_matches_sql(job.quarantine.read(), malformed_sql, data.folder)


def test_messages_join_hotels_in_same_area_exactly_once(
    data, replay, messages, run_with_crash
):
    job = weather.match_hotels(messages, materialize_directory(data), replay.folder)
    assert_matches_sql(
        run_with_crash(job, "matches"),
        streams_sql.STREAM_HOTEL_WEATHER_MATCH,
        data.folder,
    )


def test_upserts_split_and_out_of_order_deliveries(
    data, replay, changes, run_with_crash
):
    job = bookings.upsert_deliveries(changes, replay.folder, data.booking_warehouse)
    upserted_df = run_with_crash(job, "quarantine").drop("arrived_at")
    assert_matches_sql(upserted_df, streams_sql.STREAM_BOOKING_UPSERT, data.folder)
    assert_matches_sql(
        job.quarantine.read(),
        "FROM booking_changes WHERE id IS NULL OR hotel_id IS NULL",
        data.folder,
    )


def test_preferences_count_latest_booking_version_once(
    data, replay, changes, run_with_crash
):
    counts_df = run_with_crash(
        bookings.track_preferences(changes, replay.folder), "preferences"
    )
    assert_matches_sql(counts_df, streams_sql.STREAM_HOTEL_PREFERENCE, data.folder)


def test_late_arriving_check_ins_reduce_idle_days(data, replay, run_with_crash):
    job = bookings.track_idle_days(
        replay.stream("bookings", data.bookings, "date_time"), replay.folder
    )
    assert_matches_sql(
        run_with_crash(job, "idle_days"), streams_sql.STREAM_IDLE_DAYS, data.folder
    )


def test_bucketed_hotel_state_survives_restart_with_more_partitions(
    spark, frame, replay, configure
):
    hotels = [LOWEST_ID, HIGHEST_ID, *range(shuffle_partitions(spark) * 256)]
    initial_rows = [
        booking(1, hotel, srch_ci=day)
        for hotel in hotels
        for day in ("2024-01-01", "2024-01-10")
    ]
    late_rows = [
        booking(None, hotel, srch_ci="2024-01-09", date_time=LATE)
        for hotel in hotels[:50]
    ] * 2
    invalid_rows = [
        booking(2, None),
        booking(3, srch_ci=None),
        booking(4, srch_ci=""),
        (None,) * len(BOOKINGS),
    ]
    booking_stream = replay.stream(
        "bookings",
        frame(initial_rows + late_rows + invalid_rows, BOOKINGS),
        "date_time",
    )
    replay.feed(bookings.track_idle_days(booking_stream, replay.folder), [0])
    assert (
        spark.read.format("statestore").load(f"{replay.folder}/checkpoint").count()
        <= len(hotels) / 4
    )

    configure("spark.sql.shuffle.partitions", str(3 * shuffle_partitions(spark)))
    job = bookings.track_idle_days(booking_stream, replay.folder)
    replay.feed(job, [1])
    jan_1, jan_9, jan_10 = (date(2024, 1, day) for day in (1, 9, 10))
    updated = [
        (hotel, *day)
        for hotel in hotels[:50]
        for day in ((jan_9, 2, 8, True), (jan_10, 1, 1, False))
    ]
    unchanged = [(hotel, jan_1, 1, 0, False) for hotel in hotels] + [
        (hotel, jan_10, 1, 9, True) for hotel in hotels[50:]
    ]
    assert_same_rows(job.table.added(1, 2), updated)
    assert_same_rows(job.table.read(), unchanged + updated)


def test_check_ins_join_weather_regardless_of_arrival_order(
    data, replay, changes, messages, run_with_crash, as_if_large
):
    job = check_ins.start_check_in_join(
        changes, messages, materialize_directory(data), replay.folder
    )
    assert_matches_sql(
        run_with_crash(job, "pairs"), streams_sql.STREAM_CHECKIN_WEATHER, data.folder
    )


def test_check_in_join_matches_hotel_in_new_area_after_restart(frame, replay):
    changes_df = frame(
        [(*booking(1, 1), EARLY), (*booking(2, 2), LATE)], BOOKING_CHANGES
    )
    changes = replay.stream("changes", changes_df, "arrived_at")
    messages = replay.stream("messages", frame([MESSAGE], MESSAGES), "enqueued_time")
    hotels = [(1, True, "u09tv"), (2, True, "y0000")]
    for batch, blocks in enumerate((4, 1)):
        job = check_ins.start_check_in_join(
            changes,
            messages,
            frame(hotels[: batch + 1], DIRECTORY_SCHEMA),
            replay.folder,
            blocks,
        )
        replay.feed(job, [batch])
    assert_same_rows(
        job.table.read().select("booking_id", "message_id", "precision"), [(2, 1, 5)]
    )


def test_check_in_join_spreads_duplicates_of_skewed_key_across_partitions(
    frame, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = frame([(*booking(), EARLY)] * 400, BOOKING_CHANGES).coalesce(1)
    messages_df = frame(
        [(message_id, *MESSAGE[1:]) for message_id in range(20)], MESSAGES
    )
    pairs_df = check_ins.check_in_pairs(
        duplicates_df, messages_df, frame([(1, True, "y0000")], DIRECTORY_SCHEMA), 4, 2
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 4000


def test_micro_batches_do_not_read_previous_output(
    replay, changes, messages, monkeypatch
):
    monkeypatch.setattr(
        Table, "read", lambda table: pytest.fail(f"{table.path} was read")
    )
    replay.feed(
        bookings.track_preferences(changes, f"{replay.folder}/preferences"), [0, 1]
    )
    replay.feed(bookings.track_idle_days(changes, f"{replay.folder}/idle"), [0])
    replay.feed(weather.track_sessions(messages, f"{replay.folder}/sessions"), [0])


def test_warm_stays_update_from_both_streams_in_any_order(
    data, replay, changes, messages, run_with_crash
):
    seeds = {"warehouse": data.booking_warehouse, "archive": data.weather}
    job = warm_stays.track_warm_stays(
        changes, messages, materialize_directory(data), replay.folder, **seeds
    )
    assert not warm_stays.aggregate_report_days(job.table.read()).isEmpty()
    report_df = warm_stays.aggregate_report_days(run_with_crash(job, "versions"))
    assert_matches_sql(report_df, streams_sql.STREAM_LAKEHOUSE_RUN, data.folder)


@pytest.mark.parametrize("compacted", [False, True])
def test_report_table_read_avoids_shuffle_join(
    spark, frame, as_if_large, tmp_path, compacted
):
    table = warm_stays.report_days_table(spark, str(tmp_path))

    def upsert_rows(*rows: tuple[datetime, int]) -> None:
        table.upsert(
            frame(
                [
                    (day.date(), hotel, "No", "Short stay", 1, 3.0)
                    for day, hotel in rows
                ],
                table.schema,
            )
        )

    upsert_rows((EARLY, 1), (LATE, 2))
    if compacted:
        table.compact()
    upsert_rows((LATE, 3))
    upsert_rows((LATE, 4), (LATE, 5))
    assert_same_rows(table.read().select("hotel_id"), [(1,), (4,), (5,)])
    plan = explain_plan(table.read())
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_report_table_read_prunes_fully_superseded_batches(spark, frame, tmp_path):
    table = warm_stays.report_days_table(spark, str(tmp_path))

    def upsert_rows(*rows: tuple[date | None, int]) -> None:
        table.upsert(
            frame([(*row, "No", "Short stay", 1, 3.0) for row in rows], table.schema)
        )

    upsert_rows((EARLY.date(), 1), (LATE.date(), 2))
    upsert_rows((LATE.date(), 3))
    upsert_rows((LATE.date(), 4), (LATE.date(), 4))
    upsert_rows()
    assert_same_rows(table.read().select("hotel_id"), [(1,), (4,), (4,)])
    assert re.search(r"PartitionFilters: .* IN \(1,3\)", explain_plan(table.read()))

    upsert_rows((None, 5))
    upsert_rows((None, 6))
    assert_same_rows(table.read().select("hotel_id"), [(1,), (4,), (4,), (5,), (6,)])


def test_report_reads_counts_once_and_salts_skewed_cell(frame, replay, as_if_large):
    # 1582-10-10 is valid in Spark's proleptic Gregorian calendar, but not in Java's legacy hybrid calendar.
    days = ("1500-03-01", "1582-10-10", "2024-01-10")
    hotels = range(40)
    valid_rows = [
        booking(i, hotel, srch_ci=day, srch_co=None)
        for hotel in hotels
        for i, day in enumerate(days)
    ]
    invalid_rows = [
        booking(None),
        booking(7, None),
        booking(8, srch_ci=None),
        booking(9, srch_ci=""),
    ]
    seeds = {
        "warehouse": frame(valid_rows * 2 + invalid_rows, BOOKINGS),
        "archive": frame(
            [
                reading(45.0, 90.0, day, celsius)
                for day, celsius in zip(days, (-1.0, 2.0, 4.0))
            ],
            WEATHER,
        ),
    }
    changes = replay.stream(
        "changes",
        frame([(*row, EARLY) for row in invalid_rows], BOOKING_CHANGES),
        "arrived_at",
    )
    messages = replay.stream("messages", frame([], MESSAGES), "enqueued_time")
    directory_df = frame([(hotel, True, "y0000") for hotel in hotels], DIRECTORY_SCHEMA)

    with recorded_plans(directory_df.sparkSession) as plans:
        job = warm_stays.track_warm_stays(
            changes, messages, directory_df, replay.folder, **seeds
        )
    (report_plan,) = [plan for plan in plans if "/counts/" in plan and "Join" in plan]
    assert re.search(
        r"Left keys \[3\]: \[(?=.*geohash)(?=.*day)(?=.*_salt)", report_plan
    )
    assert "_pieces" in report_plan and "InMemoryTableScan" not in report_plan

    replay.feed(job, [0])
    report_df = warm_stays.aggregate_report_days(job.table.read()).select(
        "hotel_id", "booking_count", "mean_c"
    )
    assert_same_rows(report_df, [(hotel, 2, 3.0) for hotel in hotels])


def test_replay_sizes_shuffle_partitions_for_seed_tables(
    spark, data, configure, replay, changes, messages, monkeypatch
):
    partitions = []
    configure("spark.sql.shuffle.partitions", "5000")
    monkeypatch.setattr(
        warm_stays._WarmStayTables,
        "apply",
        lambda *_: partitions.append(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    seeds = {
        "warehouse": data.booking_warehouse.crossJoin(spark.range(10**10).select()),
        "archive": data.weather,
    }
    replay.feed(
        warm_stays.track_warm_stays(
            changes, messages, materialize_directory(data), replay.folder, **seeds
        ),
        [0],
    )
    assert partitions == ["5000", "5000"]


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, configure, replay, messages
):
    configure("spark.sql.shuffle.partitions", "5000")
    replay.feed(weather.track_health(messages, replay.folder), [0])
    state_dir = Path(replay.folder.removeprefix("file:"), "checkpoint", "state", "0")
    assert len(list(state_dir.glob("[0-9]*"))) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
