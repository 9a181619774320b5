"""Tests for the side outputs, failure recovery and idempotency of the batch jobs."""

import dataclasses
from datetime import date, datetime, timedelta

import pytest
from staypipe.jobs import bookings, lakehouse
from staypipe.plans.bookings_sql import BOOKINGS_BY_CITY
from staypipe.plans.stays_sql import TOP_HOTEL_PREFERENCE
from staypipe.schemas import (
    BOOKING_CHANGES,
    BOOKING_KEY,
    BOOKINGS,
    GAZETTEER,
    HOTEL_LINES,
    HOTELS,
    MESSAGES,
    WEATHER,
)
from staypipe.sources.control import INITIAL_WATERMARK, ControlTable, UnregisteredSource
from staypipe.sources.table import KeyedTable, Quarantine, Table
from tests.comparison import assert_same_rows
from tests.datasets import body, booking

RUN_START = datetime(2024, 2, 15)
DAY = timedelta(days=1)


def stop(*arguments):
    raise InterruptedError


@pytest.fixture
def open_load(spark, frame, tmp_path):
    """Return a factory that recreates the same load to simulate a restart. The target is seeded with one row."""
    ControlTable(spark, f"{tmp_path}/control").register("bookings", "other")

    def create_load(stop_in=None, **overrides):
        load = bookings.IncrementalLoad(
            "bookings",
            KeyedTable(
                spark,
                f"{tmp_path}/target",
                seed=frame([booking(1)], BOOKINGS),
                keys=BOOKING_KEY,
            ),
            ControlTable(spark, f"{tmp_path}/control"),
            quarantine=bookings.null_key_quarantine(spark, f"{tmp_path}/quarantine"),
        )
        if stop_in:
            overrides[stop_in] = dataclasses.replace(getattr(load, stop_in), audit=stop)
        return dataclasses.replace(load, **overrides)

    return create_load


@pytest.mark.parametrize(
    ("stop_in", "restart"),
    [
        ("target", RUN_START),
        ("quarantine", RUN_START),
        ("control", RUN_START),
        ("control", RUN_START + DAY),
    ],
)
def test_restarted_load_matches_uninterrupted_load(frame, open_load, stop_in, restart):
    valid_rows = [booking(1, guest_note="new"), booking(2), booking(2)]
    null_key_rows = [booking(None)] * 2 + [booking(3, None)]
    source = frame(valid_rows + null_key_rows, BOOKINGS)
    with pytest.raises(InterruptedError):
        open_load(stop_in).run(source, RUN_START)

    load = open_load()
    assert load.control.watermark("bookings") == INITIAL_WATERMARK
    assert_same_rows(
        load.target.read(), [booking(1)] if stop_in == "target" else valid_rows
    )
    load.run(source, restart)
    assert_same_rows(load.target.read(), valid_rows)
    assert_same_rows(load.quarantine.read(), null_key_rows)
    assert_same_rows(
        load.control.read(), [("bookings", restart), ("other", INITIAL_WATERMARK)]
    )


def test_loads_rows_arriving_between_failure_and_restart(frame, open_load):
    with pytest.raises(InterruptedError):
        open_load("control").run(frame([booking(2)], BOOKINGS), RUN_START)
    open_load().run(frame([booking(2), booking(3)], BOOKINGS), RUN_START)
    assert_same_rows(open_load().target.read(), [booking(1), booking(2), booking(3)])


def test_unregistered_source_raises_without_writing(frame, open_load):
    load = open_load(source_name="Bookings")
    with pytest.raises(UnregisteredSource):
        load.run(frame([booking(2)], BOOKINGS), RUN_START)
    assert load.target.version() == 0


@pytest.mark.parametrize(
    ("policy", "loaded_ids"),
    [
        (bookings.FollowRunStart(), [1, 2]),
        (bookings.FollowNewestRow(3 * DAY), [1, 2, 3]),
    ],
)
def test_resumed_catch_up_loads_late_rows_only_with_lookback(
    frame, open_load, policy, loaded_ids
):
    on_time = (*booking(2, date_time=RUN_START), RUN_START)
    late = (*booking(3, date_time=RUN_START - 3 * DAY), RUN_START + DAY)
    too_late = (*booking(4, date_time=RUN_START - 4 * DAY), RUN_START + DAY)
    open_load(policy=policy).catch_up(frame([on_time], BOOKING_CHANGES))
    runs = open_load(policy=policy).catch_up(
        frame([on_time, late, too_late], BOOKING_CHANGES)
    )
    assert [run.run_start for run in runs] == [RUN_START + 2 * DAY]
    assert sorted(row.id for row in open_load().target.read().collect()) == loaded_ids


def test_catch_up_quarantines_null_key_rows_outside_extract_windows(frame, open_load):
    null_key_rows = [
        booking(None, date_time=ts)
        for ts in (RUN_START + DAY, RUN_START - 9 * DAY, None, None)
    ]
    changes = frame(
        [(*booking(2), RUN_START), *((*row, RUN_START + DAY) for row in null_key_rows)],
        BOOKING_CHANGES,
    )
    for _ in range(2):
        open_load().catch_up(changes)
    assert_same_rows(open_load().quarantine.read(), null_key_rows)


def test_quarantine_retains_null_key_rows_with_same_timestamp_across_batches(
    frame, open_load
):
    null_key_rows = [
        booking(None, date_time=RUN_START, guest_note=note)
        for note in ("first", "second")
    ]
    for row in null_key_rows:
        open_load().run(frame([row], BOOKINGS), RUN_START)
    assert_same_rows(open_load().quarantine.read(), null_key_rows)


def test_resync_quarantines_removed_rows_and_rerun_is_noop(spark, frame, tmp_path):
    source = frame([booking(1), booking(3, date_time=RUN_START)], BOOKINGS)
    stored = [booking(1, guest_note="drifted"), booking(2), booking(3)]
    target = Table(spark, f"{tmp_path}/target", seed=frame(stored, BOOKINGS))
    removed = Quarantine(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        bookings.resync(
            source, dataclasses.replace(target, audit=stop), removed, RUN_START
        )
    bookings.resync(source, target, removed, RUN_START)
    assert_same_rows(target.read(), [booking(1), booking(3)])
    assert_same_rows(
        removed.read(), [(*stored[0], "corrected"), (*stored[1], "deleted")]
    )
    versions = target.version(), removed.version()
    bookings.resync(source, target, removed, RUN_START)
    assert (target.version(), removed.version()) == versions


def test_future_dated_row_does_not_advance_watermark_past_run_start(frame):
    extract = frame([booking(date_time=datetime(2031, 1, 1))], BOOKINGS)
    assert (
        bookings.FollowNewestRow().next_watermark(INITIAL_WATERMARK, RUN_START, extract)
        == RUN_START
    )


def test_upsert_does_not_overwrite_newer_version(spark, frame, tmp_path):
    latest = booking(1, date_time=RUN_START)
    stale = booking(1, guest_note="older")
    target = Table(
        spark, f"{tmp_path}/target", seed=frame([latest, booking(None)], BOOKINGS)
    )
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    changes = frame(
        [(*stale, RUN_START), (*booking(2, None), RUN_START)], BOOKING_CHANGES
    )
    for _ in range(2):
        bookings.upsert_latest(changes, target, quarantine, "delivery")
    assert_same_rows(target.read(), [latest])
    assert_same_rows(quarantine.read().select(*BOOKING_KEY), [(None, 1), (2, None)])


def test_monthly_summary_refresh_is_idempotent_per_run(spark, frame, tmp_path):
    warehouse = frame([booking(1)], BOOKINGS)
    extract = frame([booking(1, srch_ci="2024-02-03")] * 2, BOOKINGS)
    summary = Table(spark, str(tmp_path), bookings.MONTHLY_COUNTS_SCHEMA)
    bookings.write_monthly_counts(warehouse, summary)
    for _ in range(2):
        bookings.refresh_monthly_counts(warehouse, extract, summary, "run")
    assert_same_rows(summary.read(), [(1, date(2024, 2, 1), 2)])


def test_only_first_booking_after_2_to_30_idle_days_is_stored_as_valid(
    spark, frame, tmp_path
):
    check_in_dates = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-04",
        "2024-02-03",
        "2024-03-05",
        "soon",
    ]
    df = frame(
        [
            booking(booking_id, srch_ci=day)
            for booking_id, day in enumerate(check_in_dates)
        ]
        * 3,
        BOOKINGS,
    )
    valid, invalid = bookings.write_validated(
        df, bookings.validated_table(spark, str(tmp_path))
    )
    assert_same_rows(valid.select("id", "idle_days"), [(2, 2), (3, 30)])
    assert_same_rows(
        invalid.select("id", "idle_days"),
        [(1, 1), (4, 31), *((booking_id, 0) for booking_id in range(6))],
    )
    assert {path.name for path in tmp_path.glob("*/is_valid=*")} == {
        "is_valid=true",
        "is_valid=false",
    }
