"""Helpers for passing input columns through an operator, salting skewed keys and distributed row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.operators.skew import split_hot_keys
from staypipe.scratch import materialize
from staypipe.session import shuffle_partitions


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, which replace any columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(col.alias(name) for name, col in results.items()),
    )


def with_skew_salt(
    rows: DataFrame, key: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add a ``serial`` salt column so that partitioning by ``key`` and ``serial`` is balanced despite key skew.

    The salt is null for most rows. Each row of a hot key (one too frequent for a single task, such as null) gets a
    unique value. Those rows are materialized eagerly, so all consumers and task retries see the same values.
    """
    regular_rows, hot_rows = split_hot_keys(rows, [key], skewed_like)
    unsalted = regular_rows.withColumn("serial", F.lit(None).cast("bigint"))
    return (
        unsalted
        if hot_rows is None
        else unsalted.union(
            materialize(hot_rows.withColumn("serial", F.monotonically_increasing_id()))
        )
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    hash_by: Sequence[str],
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number per ``partition_by`` group, ordered by ``order_by`` and then a hash of ``hash_by``.

    Each group is split into hash buckets that are numbered in parallel and offset by the row count of the preceding
    buckets, so no task processes a whole group. ``rows`` is read twice, and its grouping columns must not be null.
    """
    row_hash = F.xxhash64(*hash_by)
    bucketed = rows.withColumn(
        "_bucket", F.pmod(row_hash, F.lit(4 * shuffle_partitions(rows.sparkSession)))
    )
    bucket_keys = [*partition_by, *order_by, "_bucket"]
    running_count = F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(*order_by, "_bucket")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("_start"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(row_hash)) - 1
    )
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns, (F.col("_start") + index_in_bucket).alias(output_col)
    )
