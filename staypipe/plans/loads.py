"""Booking loads: staging, watermark-based incremental upserts, and load reports."""

import dataclasses
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from staypipe.jobs.bookings import (
    MONTHLY_COUNTS_SCHEMA,
    FollowNewestRow,
    FollowRunStart,
    IncrementalLoad,
    build_run_report,
    null_key_quarantine,
    upsert_latest,
    refresh_monthly_counts,
    resync,
    stage_bookings,
    write_monthly_counts,
)
from staypipe.operators import upsert
from staypipe.operators.history import lateness_by_day
from staypipe.operators.ranges import assign_equal_width_slices
from staypipe.operators.skew import repartition_small_scan
from staypipe.schemas import BOOKING_COLUMNS, BOOKING_KEY, BOOKINGS
from staypipe.scratch import create_scratch_folder, small_frame
from staypipe.sources.control import ControlTable, read_watermark
from staypipe.sources.dataset import BOOKING_SOURCE, Dataset
from staypipe.sources.files import read_records
from staypipe.sources.jdbc import Database, DatabaseTarget, embedded_database
from staypipe.sources.table import KeyedTable, Quarantine, Table

# Default run start time, fixed so that load results are reproducible.
RUN_START = datetime(2024, 2, 15)


class SimulatedFailure(Exception):
    """Raised to abort a load attempt when testing restart recovery."""


def _with_failure_before_commit(table: Table) -> Table:
    """Return a copy of ``table`` that fails after writing its data files but before committing them."""

    def raise_failure(written_df: DataFrame) -> None:
        raise SimulatedFailure

    return dataclasses.replace(table, audit=raise_failure)


def _open_load(
    data: Dataset,
    folder: str | None = None,
    *,
    quarantine: bool = False,
    rewrite: bool = True,
) -> IncrementalLoad:
    """Open an incremental load with its warehouse and control table seeded from the dataset.

    ``folder`` defaults to a new scratch folder. With ``rewrite``, each run writes the full merged warehouse;
    otherwise it writes only its changes.
    """
    spark = data.spark
    folder = folder or create_scratch_folder(data.spark, "load")
    return IncrementalLoad(
        BOOKING_SOURCE,
        KeyedTable(
            spark,
            f"{folder}/warehouse",
            seed=data.booking_warehouse,
            keys=BOOKING_KEY,
            rewrite=rewrite,
        ),
        ControlTable(spark, f"{folder}/control", seed=data.load_control),
        quarantine=(
            null_key_quarantine(spark, f"{folder}/quarantine") if quarantine else None
        ),
    )


def _get_lower_bound(data: Dataset) -> datetime:
    return FollowRunStart().lower_bound(
        read_watermark(data.load_control, BOOKING_SOURCE)
    )


def get_pending_extract(data: Dataset) -> DataFrame:
    """Return the bookings that the next incremental run would extract."""
    return upsert.filter_changed_since(data.bookings, _get_lower_bound(data))


def booking_staging_load(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    file_format: str = "parquet",
    destination: str | None = None,
) -> DataFrame:
    """Load the booking files twice and return the staging table. Each load overwrites it, so reruns are idempotent."""
    source_df = read_records(
        spark, files or Dataset(spark, data_dir).path("bookings"), file_format
    )
    staging = Table(
        spark, destination or create_scratch_folder(spark, "staging"), source_df.schema
    )
    stage_bookings(source_df, staging)
    stage_bookings(source_df, staging)
    return staging.read()


def booking_first_load(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Run the initial booking load with no existing control table and return its watermarks and row counts."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "first-load")
    control = ControlTable(spark, f"{folder}/control")
    control.register(BOOKING_SOURCE)
    staging = Table(spark, f"{folder}/staging", data.bookings.schema)
    staged_count = stage_bookings(data.bookings, staging)
    run, counts = dataclasses.replace(_open_load(data), control=control).run_and_count(
        staging.read(), run_start
    )
    watermarks = (run.old_watermark, control.watermark(BOOKING_SOURCE))
    row_counts = (
        staged_count,
        counts.extracted,
        counts.target_before,
        counts.kept,
        counts.target_after,
    )
    return small_frame(
        spark,
        [(BOOKING_SOURCE, *watermarks, *row_counts)],
        "tablename string, old_start_time timestamp_ntz, start_time timestamp_ntz, staged_rows bigint, "
        "extracted_rows bigint, target_rows_before bigint, kept_rows bigint, target_rows_after bigint",
    )


def booking_incremental_upsert(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Upsert the bookings at or after the stored watermark and return the warehouse."""
    data = Dataset(spark, data_dir)
    load = _open_load(data)
    load.run_and_count(data.bookings, run_start)
    return load.target.read()


def booking_upsert_restart(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Return the warehouse after a load recovers from two simulated failures.

    The first attempt fails during the warehouse write, the second between that write and the watermark commit.
    Attempts share only persisted state. Extracted rows with a null key are quarantined.
    """
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "load")
    first, second, third = (_open_load(data, folder, quarantine=True) for _ in range(3))
    with suppress(SimulatedFailure):
        dataclasses.replace(
            first, target=_with_failure_before_commit(first.target)
        ).run(data.bookings, run_start)
    with suppress(SimulatedFailure):
        dataclasses.replace(
            second, control=_with_failure_before_commit(second.control)
        ).run(data.bookings, run_start)
    third.run(data.bookings, run_start)
    return third.target.read()


def booking_database_upsert(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_start: datetime = RUN_START,
) -> DataFrame:
    """Stage and upsert the booking changes in a relational database and return the target table.

    Uses the tables ``trial_staging`` and ``trial_target``; the target must be absent or empty.
    ``database`` defaults to an embedded database, which requires a single-process session.
    """
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "database-load")
    database = database or embedded_database(spark)
    staging = database.table("trial_staging")
    target_table = database.table("trial_target")
    stage_bookings(data.booking_changes.select(*BOOKING_COLUMNS), staging)
    target_table.append(repartition_small_scan(data.booking_warehouse))
    target = DatabaseTarget(
        target_table, BOOKING_KEY, Table(spark, f"{folder}/journal", BOOKINGS)
    )
    control = ControlTable(spark, f"{folder}/control", seed=data.load_control)
    IncrementalLoad(BOOKING_SOURCE, target, control).run(staging, run_start)
    return target_table.read()


def booking_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the booking changes with one nightly run per day and return the warehouse.

    Each run resumes from the previous run's watermark. The watermark tracks run start time, so a row that
    arrives after the nightly run for its event date is never loaded.
    """
    data = Dataset(spark, data_dir)
    load = _open_load(data, quarantine=True, rewrite=False)
    load.catch_up(data.booking_changes)
    return load.target.read()


def booking_lookback_catchup(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=3)
) -> DataFrame:
    """Backfill with an event-time watermark and a lookback window for late data, returning one row per nightly run."""
    data = Dataset(spark, data_dir)
    load = dataclasses.replace(
        _open_load(data, quarantine=True, rewrite=False),
        policy=FollowNewestRow(lookback),
    )
    initial_target_df = load.target.read()
    return build_run_report(initial_target_df, load.catch_up(data.booking_changes))


def booking_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the booking changes, keeping only the latest version per key, and return the warehouse."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "merge")
    target = Table(spark, f"{folder}/warehouse", seed=data.booking_warehouse)
    upsert_latest(
        data.booking_changes,
        target,
        Table(spark, f"{folder}/quarantine"),
        "booking changes",
    )
    return target.read()


def watermark_control_update(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Return the control table after registering both booking sources and advancing one to its max event time."""
    data = Dataset(spark, data_dir)
    control = ControlTable(
        spark, create_scratch_folder(spark, "control"), seed=data.load_control
    )
    control.register("booking_changes", BOOKING_SOURCE)
    policy = FollowNewestRow(whole_seconds=True)
    control.advance(
        BOOKING_SOURCE,
        policy.next_watermark(
            control.watermark(BOOKING_SOURCE), run_start, data.bookings
        ),
    )
    return control.read()


def hotel_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next incremental run changes the stored booking counts per hotel and check-in month."""
    data = Dataset(spark, data_dir)
    summary = Table(
        spark, create_scratch_folder(spark, "monthly-counts"), MONTHLY_COUNTS_SCHEMA
    )
    write_monthly_counts(data.booking_warehouse, summary)
    return refresh_monthly_counts(
        data.booking_warehouse, get_pending_extract(data), summary, "next run"
    )


def booking_range_extract(
    spark: SparkSession, data_dir: str, slices: int = 10
) -> DataFrame:
    """Assign each booking at or after the watermark to an id range for parallel extraction."""
    return assign_equal_width_slices(
        get_pending_extract(Dataset(spark, data_dir)), slices
    )


def target_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows with no matching key in the next incremental extract."""
    data = Dataset(spark, data_dir)
    return upsert.get_unmatched_target_rows(
        data.booking_warehouse, get_pending_extract(data)
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next run by classifying each extracted key as insert, update, unchanged or moved."""
    data = Dataset(spark, data_dir)
    return upsert.describe_changes(data.booking_warehouse, get_pending_extract(data))


def source_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows below the watermark that differ between source and warehouse. No later run would correct them."""
    data = Dataset(spark, data_dir)
    lower_bound = _get_lower_bound(data)
    source_df, warehouse_df = (
        upsert.filter_unchanged_since(df, lower_bound)
        for df in (data.bookings, data.booking_warehouse)
    )
    return upsert.compute_symmetric_difference(source_df, warehouse_df)


def warehouse_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair drift that incremental loads miss and return the warehouse and deleted rows, labelled by action."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "resync")
    target = Table(spark, f"{folder}/warehouse", seed=data.booking_warehouse)
    return resync(
        data.bookings,
        target,
        Quarantine(spark, f"{folder}/removed"),
        _get_lower_bound(data),
    )


def late_booking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving booking changes per day, to help size the lookback window."""
    return lateness_by_day(Dataset(spark, data_dir).booking_changes)
