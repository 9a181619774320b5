"""Booking load jobs: stage incoming files and incrementally upsert them into the warehouse."""

import dataclasses
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe.concurrency import run_concurrently
from staypipe.functions.dates import to_naive_utc, timestamp_literal
from staypipe.operators.bookings import monthly_count_changes, monthly_counts
from staypipe.operators.idle import split_validated, validate_bookings
from staypipe.operators.skew import lookup_join
from staypipe.operators.upsert import (
    filter_changed_since,
    find_drifted_keys,
    get_latest_versions,
    replaced_rows,
    split_by_key_completeness,
    compute_upsert_metrics,
)
from staypipe.schemas import BOOKING_KEY, BOOKINGS
from staypipe.scratch import materialize, small_frame
from staypipe.sources.control import ControlTable
from staypipe.sources.jdbc import DatabaseTable, DatabaseTarget, RowCountMismatch
from staypipe.sources.table import KeyedTable, Quarantine, Table

log = logging.getLogger(__name__)

MONTHLY_COUNTS_SCHEMA = "hotel_id bigint, check_in_month date, booking_count bigint"

_RUN_REPORT_SCHEMA = (
    "run_start timestamp_ntz, lower_bound timestamp_ntz, extracted_rows bigint, replaced_rows bigint, "
    "target_rows bigint, new_watermark timestamp_ntz"
)


def stage_bookings(bookings_df: DataFrame, staging: Table | DatabaseTable) -> int:
    """Overwrite the staging table with ``bookings_df``, then verify and return the row count."""
    rows_read = bookings_df.count()

    def validate_row_count(written_df: DataFrame) -> None:
        if (rows_written := written_df.count()) != rows_read:
            raise RowCountMismatch(staging.path, rows_read, rows_written)
        if staging.audit:
            staging.audit(written_df)

    # DatabaseTable already validates the row count of every write.
    audited_table = (
        dataclasses.replace(staging, audit=validate_row_count)
        if isinstance(staging, Table)
        else staging
    )
    audited_table.replace(bookings_df)
    log.info("staged %d bookings", rows_read)
    return rows_read


@dataclass(frozen=True)
class FollowRunStart:
    """Set the watermark to the run start time. Late-arriving rows with an earlier event time are never loaded."""

    def lower_bound(self, watermark: datetime) -> datetime:
        return watermark.replace(microsecond=0)

    def next_watermark(
        self, watermark: datetime, run_start: datetime, extract_df: DataFrame
    ) -> datetime:
        return run_start


@dataclass(frozen=True)
class FollowNewestRow:
    """Advance the watermark to the latest loaded event time, rereading a ``lookback`` window for late-arriving rows.

    The watermark never moves backwards. It is capped at the run start so that a future-dated row cannot stall loads.
    """

    lookback: timedelta = timedelta(0)
    whole_seconds: bool = False

    def lower_bound(self, watermark: datetime) -> datetime:
        return watermark - self.lookback

    def next_watermark(
        self, watermark: datetime, run_start: datetime, extract_df: DataFrame
    ) -> datetime:
        capped_time = F.least("date_time", timestamp_literal(run_start))
        max_event_time = (
            filter_changed_since(extract_df, watermark)
            .agg(F.max(capped_time))
            .first()[0]
            or watermark
        )
        return max(
            watermark,
            (
                max_event_time.replace(microsecond=0)
                if self.whole_seconds
                else max_event_time
            ),
        )


class Run(NamedTuple):
    """Result of a completed incremental run. ``extract`` holds the loaded rows."""

    run_start: datetime
    old_watermark: datetime
    lower_bound: datetime
    new_watermark: datetime
    extract: DataFrame


class RunCounts(NamedTuple):
    extracted: int
    target_before: int
    target_after: int

    @property
    def kept(self) -> int:
        return self.target_after - self.extracted


@dataclass(frozen=True)
class IncrementalLoad:
    """Extract source rows starting at the stored watermark and upsert them into a target.

    The watermark is committed last, so an interrupted run can be retried and will reload its rows. This is
    idempotent for rows with a complete key but would duplicate rows with a null key, so pass a ``quarantine``
    to keep those out of the target. Without one, retry with the same ``run_start`` and an unchanged source,
    so that an already committed merge is skipped.
    """

    source_name: str
    target: KeyedTable | DatabaseTarget
    control: ControlTable
    policy: FollowRunStart | FollowNewestRow = FollowRunStart()
    quarantine: Quarantine | None = None

    def pending(self, source: DataFrame | DatabaseTable) -> DataFrame:
        """Return the rows of ``source`` that the next run would extract."""
        lower_bound = self.policy.lower_bound(self.control.watermark(self.source_name))
        return (
            filter_changed_since(source, lower_bound)
            if isinstance(source, DataFrame)
            else source.read(lower_bound)
        )

    def run(self, source: DataFrame | DatabaseTable, run_start: datetime) -> Run:
        """Run one incremental load. Capture ``run_start`` before opening the source, or rows may be missed."""
        run_start = to_naive_utc(run_start)
        watermark = self.control.watermark(self.source_name)
        label = self._label(run_start)
        pending_df = self.pending(source)
        # Unlike files, a database can change during the merge, so materialize its rows to read them only once.
        extract_df = self._store(
            pending_df if isinstance(source, DataFrame) else materialize(pending_df),
            label,
        )
        new_watermark = self.policy.next_watermark(watermark, run_start, extract_df)
        self.control.advance(self.source_name, new_watermark, label)
        log.info(
            "%s: the watermark has moved from %s to %s",
            self.source_name,
            watermark,
            new_watermark,
        )
        return Run(
            run_start,
            watermark,
            self.policy.lower_bound(watermark),
            new_watermark,
            extract_df,
        )

    def run_and_count(
        self, source: DataFrame | DatabaseTable, run_start: datetime
    ) -> tuple[Run, RunCounts]:
        """Run one incremental load, counting the extracted rows and the target rows before and after."""
        count_before = self.target.count()
        run = self.run(source, run_start)
        extracted_count, count_after = run_concurrently(
            self.control.spark, run.extract.count, self.target.count
        )
        counts = RunCounts(extracted_count, count_before, count_after)
        log.info(
            "%s: %d rows extracted; the target had %d and has %d",
            self.source_name,
            *counts,
        )
        return run, counts

    def catch_up(self, changes_df: DataFrame) -> list[Run]:
        """Backfill nightly runs, one at the midnight following each distinct ``arrived_at`` date.

        Each run sees only rows that arrived before its start. Completed runs are skipped on retry. The quarantine
        receives every row with a null key, including rows that are undated or too late for any run to extract.
        """
        if self.quarantine is not None:
            _, null_key_df = split_by_key_completeness(
                changes_df.drop("arrived_at"), self.target.keys
            )
            self.quarantine.admit(null_key_df)
        arrival_dates = (
            changes_df.select(F.col("arrived_at").cast("date")).distinct().collect()
        )
        run_starts = sorted(
            datetime.combine(day + timedelta(days=1), time())
            for (day,) in arrival_dates
        )
        runs = []
        for run_start in run_starts:
            if not self.control.has(self._label(run_start)):
                arrived_df = changes_df.filter(
                    F.col("arrived_at") < timestamp_literal(run_start)
                )
                runs.append(self.run(arrived_df.drop("arrived_at"), run_start))
        return runs

    def _store(self, df: DataFrame, label: str) -> DataFrame:
        """Write the extracted rows, quarantining null keys if configured, and return those upserted into the target."""
        if self.quarantine is None:
            self.target.upsert(df, label)
            return df
        valid_df, null_key_df = split_by_key_completeness(df, self.target.keys)
        run_concurrently(
            df.sparkSession,
            lambda: self.target.upsert(valid_df),
            lambda: self.quarantine.admit(null_key_df),
        )
        return valid_df

    def _label(self, run_start: datetime) -> str:
        return f"{self.source_name} at {run_start.isoformat()}"


def build_run_report(initial_target_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Report the bounds and the extracted, replaced and target row counts per successive run of a quarantining load."""
    metrics = (
        compute_upsert_metrics(
            initial_target_df, [run.extract for run in runs]
        ).collect()
        if runs
        else []
    )
    counts_by_run = {
        run_index: (extracted, replaced) for run_index, extracted, replaced in metrics
    }
    target_count, rows = initial_target_df.count(), []
    for run_index, run in enumerate(runs):
        extracted, replaced = counts_by_run.get(run_index, (0, 0))
        target_count += extracted - replaced
        rows.append(
            (
                run.run_start,
                run.lower_bound,
                extracted,
                replaced,
                target_count,
                run.new_watermark,
            )
        )
    return small_frame(initial_target_df.sparkSession, rows, _RUN_REPORT_SCHEMA)


def null_key_quarantine(
    spark: SparkSession, path: str, schema: StructType = BOOKINGS
) -> Quarantine:
    """Return the quarantine table for bookings with a null key. Replays and overlapping runs add no duplicates."""
    return Quarantine(spark, path, schema, compact_after=24)


def upsert_latest(
    changes_df: DataFrame, target: Table, quarantine: Table, label: str
) -> None:
    """Upsert changes, keeping only the latest version of each key even if versions arrive out of order.

    Existing and incoming rows with a null key are moved to ``quarantine``. ``label`` identifies this batch of changes.
    """
    combined_df = target.read().unionByName(changes_df, allowMissingColumns=True)
    valid_df, null_key_df = split_by_key_completeness(combined_df)
    quarantine.append(null_key_df, label)
    target.replace(get_latest_versions(valid_df).drop("arrived_at"), label)


def resync(
    source_df: DataFrame, target: Table, quarantine: Quarantine, pending_from: datetime
) -> DataFrame:
    """Reconcile the target with the source by key, skipping keys that the next incremental run will load.

    Rows are saved to ``quarantine`` before being deleted or overwritten. Returns the resulting target rows plus the
    deleted rows, each with its ``action``: inserted, corrected, deleted or kept. Writes nothing if there is no drift.
    """
    before_df = target.read()
    drift_df = materialize(find_drifted_keys(source_df, before_df, pending_from))
    if drift_df.isEmpty():
        return before_df.withColumn("action", F.lit("kept"))
    stale_df = materialize(lookup_join(before_df, drift_df, BOOKING_KEY, "inner"))
    quarantine.admit(stale_df)
    unchanged_df = lookup_join(before_df, drift_df, BOOKING_KEY, "anti")
    upserts_df = lookup_join(source_df, drift_df, BOOKING_KEY, "semi")
    after_df = lookup_join(
        target.replace(unchanged_df.unionByName(upserts_df)), drift_df, BOOKING_KEY
    ).fillna({"action": "kept"})
    return after_df.unionByName(stale_df.filter("action = 'deleted'"))


def validated_table(
    spark: SparkSession, path: str, booking_schema: StructType = BOOKINGS
) -> Table:
    """The table of ``store_validated``, with the folders ``is_valid=true`` and ``is_valid=false``."""
    schema = (
        StructType(list(booking_schema))
        .add("idle_days", "integer")
        .add("is_valid", "boolean")
    )
    return Table(spark, path, schema, partition_by=["is_valid"])


def write_validated(
    bookings_df: DataFrame, table: Table, label: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate bookings, write the valid and invalid outputs in a single commit, and return both."""
    return split_validated(table.replace(validate_bookings(bookings_df), label))


def write_monthly_counts(warehouse_df: DataFrame, summary: Table) -> None:
    """Recompute booking counts by hotel and check-in month over the full warehouse, and overwrite the summary."""
    summary.replace(monthly_counts(warehouse_df))


def refresh_monthly_counts(
    warehouse_df: DataFrame, extract_df: DataFrame, summary: Table, label: str
) -> DataFrame:
    """Incrementally update the summary for an upsert of ``extract_df`` into ``warehouse_df``.

    ``label`` identifies the run, making replays idempotent. Returns the count changes for each group.
    """
    replaced_df = replaced_rows(
        warehouse_df.select(*BOOKING_KEY, "srch_ci"), extract_df
    )
    deltas_df = materialize(
        monthly_count_changes(summary.read(), extract_df, replaced_df)
    )
    counts_df = deltas_df.select(
        "hotel_id", "check_in_month", F.col("rows_after").alias("booking_count")
    )
    summary.replace(counts_df.filter(F.col("booking_count") > 0), label)
    return deltas_df
