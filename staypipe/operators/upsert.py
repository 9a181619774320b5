"""Extract changed rows, upsert them into a target, and report the effects of an upsert."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import timestamp_literal
from staypipe.operators.skew import lookup_join
from staypipe.schemas import BOOKING_COLUMNS, BOOKING_KEY
from staypipe.scratch import small_frame


def filter_changed_since(rows: DataFrame, watermark: datetime) -> DataFrame:
    """Keep rows with ``date_time`` at or after ``watermark``. The filter is pushed down to the scan or database."""
    return rows.filter(F.col("date_time") >= timestamp_literal(watermark))


def filter_unchanged_since(rows: DataFrame, watermark: datetime) -> DataFrame:
    """Keep the rows that ``filter_changed_since`` excludes, including those with a null ``date_time``."""
    return rows.filter(
        F.col("date_time").isNull()
        | (F.col("date_time") < timestamp_literal(watermark))
    )


def split_by_key_completeness(
    rows: DataFrame, keys: Sequence[str] = BOOKING_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a complete key and those with a null in any key column."""
    has_complete_key = reduce(
        lambda acc, key: acc & F.col(key).isNotNull(), keys, F.lit(True)
    )
    return rows.filter(has_complete_key), rows.filter(~has_complete_key)


def get_unmatched_target_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = BOOKING_KEY,
    *,
    few_keys: bool = False,
) -> DataFrame:
    """Return target rows whose key is not in ``changes``. Keys containing a null never match, so those rows stay."""
    return lookup_join(
        target, changes.select(*keys).distinct(), keys, "anti", bounded=few_keys
    )


def replaced_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = BOOKING_KEY
) -> DataFrame:
    """Return target rows whose key appears in ``changes``."""
    return lookup_join(target, changes.select(*keys).distinct(), keys, "semi")


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = BOOKING_KEY
) -> DataFrame:
    """Return all changes, including duplicates, plus unmatched target rows. Changes always take precedence."""
    return get_unmatched_target_rows(target, changes, keys).unionByName(changes)


def latest_delivery(
    rows: DataFrame, keys: Sequence[str], delivery: str, *, few_keys: bool = False
) -> DataFrame:
    """Return all rows with the maximum ``delivery`` value for each key, treating null as the oldest.

    Equivalent to upserting the deliveries in order. Rows with a null key are always kept.
    ``few_keys`` declares that key cardinality is bounded, which avoids shuffling the rows and lets the scan
    prune fully superseded deliveries.
    """
    delivered = rows.filter(F.col(delivery).isNotNull())
    latest = delivered.groupBy(*keys).agg(F.max(delivery).alias("_latest"))
    if few_keys:
        latest_rows = latest.collect()
        latest = small_frame(rows.sparkSession, latest_rows, latest.schema)
        # Prune only if there are no null keys, since those rows could be in any delivery.
        if all(value is not None for row in latest_rows for value in row):
            rows = rows.filter(
                F.col(delivery).isNull()
                | F.col(delivery).isin({row["_latest"] for row in latest_rows})
            )
    is_latest = F.col("_latest").isNull() | (F.col(delivery) == F.col("_latest"))
    return (
        lookup_join(rows, latest, keys, bounded=few_keys)
        .filter(is_latest)
        .drop("_latest")
    )


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Return each key with the ``sort_columns`` of its maximum row, ordered by those columns with nulls lowest.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*sort_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_versions(bookings: DataFrame) -> DataFrame:
    """Return the latest row per key by ``date_time``, breaking ties by ``arrived_at`` and then the other columns."""
    timestamp_columns = ["date_time", "arrived_at"]
    tiebreakers = [
        name
        for name in bookings.columns
        if name not in (*BOOKING_KEY, *timestamp_columns)
    ]
    return get_max_row_per_key(
        bookings, BOOKING_KEY, [*timestamp_columns, *tiebreakers]
    ).select(*bookings.columns)


def compute_upsert_metrics(
    target: DataFrame, extracts: Sequence[DataFrame]
) -> DataFrame:
    """Compute (run, extracted_rows, replaced_rows) for upserting ``extracts`` in order, numbering runs from 0.

    For each key, a run replaces the rows from the previous run with that key, or else from the target, so one pass
    over the target's keys covers all runs. Empty extracts produce no row. Extracted keys must not contain nulls.
    """
    keys_by_run = (
        extract.select(*BOOKING_KEY, F.lit(run).alias("run"))
        for run, extract in enumerate(extracts)
    )
    extracted_keys = reduce(DataFrame.union, keys_by_run)
    matched_target_keys = replaced_rows(
        target.select(*BOOKING_KEY), extracted_keys
    ).withColumn("run", F.lit(-1))
    key_window = Window.partitionBy(*BOOKING_KEY).orderBy("run")
    return (
        extracted_keys.union(matched_target_keys)
        .groupBy(*BOOKING_KEY, "run")
        .count()
        .withColumn("replaced", F.lag("count", 1, 0).over(key_window))
        .filter(F.col("run") >= 0)
        .groupBy("run")
        .agg(
            F.sum("count").alias("extracted_rows"),
            F.sum("replaced").alias("replaced_rows"),
        )
    )


def count_row_occurrences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count each distinct row in two tables with the same schema, as in_first and in_second. Nulls compare equal."""
    tagged = first.withColumn("_first", F.lit(True)).unionByName(
        second.withColumn("_first", F.lit(False))
    )
    return tagged.groupBy(*first.columns).agg(
        F.count_if("_first").alias("in_first"),
        F.count_if(~F.col("_first")).alias("in_second"),
    )


def compute_symmetric_difference(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return distinct rows present in only one table, with their ``side``. Both directions share one shuffle."""
    side = F.when(F.col("in_second") == 0, "source_only").when(
        F.col("in_first") == 0, "warehouse_only"
    )
    row_counts = count_row_occurrences(source, warehouse)
    return row_counts.select(side.alias("side"), *source.columns).filter(
        F.col("side").isNotNull()
    )


def find_drifted_keys(
    source: DataFrame, target: DataFrame, watermark: datetime
) -> DataFrame:
    """Return complete keys whose rows differ in value or count, with the ``action`` that would reconcile the target.

    Keys with a source row at or after ``watermark`` are excluded, since an incremental run will load them.
    """
    is_pending = (F.col("in_first") > 0) & (
        F.col("date_time") >= timestamp_literal(watermark)
    )
    action_sql = "CASE WHEN sum(in_second) = 0 THEN 'inserted' WHEN sum(in_first) = 0 THEN 'deleted' ELSE 'corrected' END"
    return (
        count_row_occurrences(
            split_by_key_completeness(source)[0], split_by_key_completeness(target)[0]
        )
        .groupBy(*BOOKING_KEY)
        .agg(
            F.expr(f"{action_sql} AS action"),
            (
                F.expr("any(in_first != in_second)") & (F.count_if(is_pending) == 0)
            ).alias("has_drifted"),
        )
        .filter("has_drifted")
        .drop("has_drifted")
    )


def describe_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview an upsert, returning action, new_rows and old_rows for each complete key in ``changes``.

    An existing key is ``unchanged`` if the target has the same rows with the same counts, and ``update``
    otherwise. A new key is ``moved`` if the target has the booking under another hotel, where the upsert
    would leave a stale row, and ``insert`` otherwise.
    """
    incoming, _ = split_by_key_completeness(changes.select(*BOOKING_COLUMNS))
    existing, _ = split_by_key_completeness(target.select(*BOOKING_COLUMNS))
    key_stats = (
        count_row_occurrences(incoming, replaced_rows(existing, incoming))
        .groupBy(*BOOKING_KEY)
        .agg(
            F.sum("in_first").alias("new_rows"),
            F.sum("in_second").alias("old_rows"),
            F.every(F.col("in_first") == F.col("in_second")).alias("same"),
        )
    )
    existing_ids = (
        replaced_rows(existing.select("id"), incoming, ["id"])
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    action = (
        F.when(F.col("same"), "unchanged")
        .when(F.col("old_rows") > 0, "update")
        .when(F.col("stored"), "moved")
        .otherwise("insert")
    )
    joined = lookup_join(
        key_stats, existing_ids, ["id"], skewed_like=incoming, scatter_by=["hotel_id"]
    )
    return joined.select(*BOOKING_KEY, action.alias("action"), "new_rows", "old_rows")
