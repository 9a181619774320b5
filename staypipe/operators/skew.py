"""Mitigate data skew, particularly in joins with hot keys.

Adaptive query execution (AQE) does not handle the two joins in this module. It splits a skewed partition only
when both sides come directly from a shuffle, which an aggregated lookup table does not. It also detects skew
by input size, which is a poor predictor of the cost of a many-to-many join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.scratch import small_frame
from staypipe.session import shuffle_partitions

_BUCKETS_PER_TASK = 16
_SPLITS_PER_TASK = 8
_MERGE_GROUPS = 256
_MIN_BLOCK_ROWS = 128

# Minimum input per task for expensive work, and the size up to which a Parquet file may be a single row group.
_MIN_SPLIT_BYTES = 256 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, otherwise typically an overestimate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_small(rows: DataFrame) -> bool:
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= broadcast_threshold


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few files across the cores, before work that costs far more than a shuffle.

    Large inputs, inputs with many files and streaming inputs are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_SPLIT_BYTES)
    return (
        rows.repartition(num_partitions)
        if size_bytes < cores * _ROW_GROUP_BYTES
        and len(rows.inputFiles()) < num_partitions
        else rows
    )


def _with_salt(rows: DataFrame, salt_column: str, num_salts: Column) -> DataFrame:
    """Add ``salt_column``, a value in [0, ``num_salts``) that distributes rows evenly, including exact duplicates.

    The salt is derived from the row's position in its sorted partition. Unlike a random salt, it does not
    depend on the order in which rows arrive, so a retried task sends every row to the same partition as the
    failed attempt.
    """
    row_id = F.monotonically_increasing_id()
    return rows.sortWithinPartitions(*rows.columns).withColumn(
        salt_column, F.pmod(F.xxhash64(row_id), num_salts)
    )


def _bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the key's hash bucket. The casts make narrower key types on the other join side hash identically."""
    types = dict(rows.dtypes)
    keys_sql = ", ".join(f"CAST(`{key}` AS {types[key]})" for key in keys)
    return F.expr(
        f"pmod(xxhash64({keys_sql}), {shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_TASK})"
    )


def _find_hot_buckets(
    rows: DataFrame, bucket: Column, weight: str | None = None
) -> DataFrame | None:
    """Return (_bucket, _pieces): buckets over half the average partition size and their salt counts, or ``None``.

    The bucket count depends on the cluster rather than the data, which bounds the size of the result.
    """
    bucket_sizes = (
        rows.groupBy(bucket).agg(F.sum(weight) if weight else F.count("*")).collect()
    )
    rows_per_task = sum(size for _, size in bucket_sizes) / shuffle_partitions(
        rows.sparkSession
    )
    hot_buckets = [
        (key, min(size, math.ceil(_SPLITS_PER_TASK * size / rows_per_task)))
        for key, size in bucket_sizes
        if size > rows_per_task / 2
    ]
    return (
        F.broadcast(
            small_frame(
                rows.sparkSession, hot_buckets, "_bucket bigint, _pieces bigint"
            )
        )
        if hot_buckets
        else None
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], skewed_like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with regular keys and those with potentially hot keys (``None`` if there are none).

    If given, ``skewed_like`` is profiled for skew instead of ``rows``, as in ``lookup_join``.
    """
    bucket = _bucket(rows, keys)
    profiled = rows if skewed_like is None else skewed_like
    hot_buckets = None if _is_small(profiled) else _find_hot_buckets(profiled, bucket)
    if hot_buckets is None:
        return rows, None
    is_hot = bucket == F.col("_bucket")
    return rows.join(hot_buckets, is_hot, "anti"), rows.join(
        hot_buckets, is_hot, "semi"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    weight: str | None = None,
    scatter_by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` that has few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The result matches a regular join, with the columns
    of ``rows`` first. If either side is within the session's broadcast threshold, a regular join is used.
    Otherwise, one pass over the join keys counts rows in a fixed number of hash buckets. Rows in hot buckets
    are salted, and only those buckets' lookup rows are replicated for each salt. Keys containing a null never
    match, so their rows are excluded from the counts and spread across partitions.

    ``skewed_like`` has the same key columns and distribution as ``rows`` and is profiled instead. Pass it when
    ``rows`` is expensive to compute. If it is already aggregated by key, ``weight`` names the count column.

    ``scatter_by`` names columns that distinguish rows within a key; their hash is used as the salt. Without it,
    exact duplicates are assumed possible, so hot rows are read once more and sorted to be salted by position.

    ``bounded`` declares that the lookup does not grow with the data (e.g. one row per day). It forces a broadcast,
    since Spark would otherwise estimate the lookup's size from its source table.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup.columns if name not in keys]
    )
    profiled = rows if skewed_like is None else skewed_like
    if bounded or _is_small(profiled) or _is_small(lookup):
        return rows.join(
            F.broadcast(lookup) if bounded else lookup, list(keys), how
        ).select(*rows.columns, *lookup_columns)

    has_key = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    bucket = _bucket(rows, keys)
    row_hash = F.xxhash64(F.spark_partition_id(), *(scatter_by or rows.columns))
    hot_buckets = _find_hot_buckets(profiled.filter(has_key), bucket, weight)
    is_hot = bucket == F.col("_bucket")
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_pieces", F.lit(1))
            if hot_buckets is None
            else df.join(hot_buckets, is_hot, "left")
        )

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.select(
            *rows.columns, F.when(has_key, salt).otherwise(row_hash).alias("_salt")
        )

    if hot_buckets is None or scatter_by:
        salted_rows = apply_salt(
            with_salt_count(rows),
            F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0),
        )
    else:
        salted_hot_rows = _with_salt(
            rows.join(hot_buckets, is_hot), "_salt", num_salts
        ).select(*rows.columns, "_salt")
        salted_rows = apply_salt(
            rows.join(hot_buckets, is_hot, "anti"), F.lit(0)
        ).union(salted_hot_rows)
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).select(
        *rows.columns, *lookup_columns
    )


def _plan_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the number of blocks per join side for each area present in both inputs.

    Blocks are as large as possible while still giving every task several tiles, which minimizes replication.
    """
    tagged = left.selectExpr("area", "true AS is_left").union(
        right.selectExpr("area", "false")
    )
    counts = tagged.groupBy("area").agg(
        F.expr("count_if(is_left) AS lefts"), F.expr("count_if(NOT is_left) AS rights")
    )
    # Safe to collect: one row per area, so at most 32 ** 3 rows.
    areas = counts.filter("lefts > 0 AND rights > 0").collect()
    target_tiles = shuffle_partitions(left.sparkSession) * _SPLITS_PER_TASK
    block_rows = max(
        _MIN_BLOCK_ROWS,
        math.isqrt(
            sum(left_count * right_count for _, left_count, right_count in areas)
            // target_tiles
        ),
    )
    tiles = [
        (area, *(min(target_tiles, math.ceil(size / block_rows)) for size in sizes))
        for area, *sizes in areas
    ]
    return F.broadcast(
        small_frame(
            left.sparkSession,
            tiles,
            "area string, _left_blocks bigint, _right_blocks bigint",
        )
    )


def _replicate_to_tiles(
    rows: DataFrame, tiles: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row to one block on its own side and replicate it for every block on the other side."""
    salted_rows = _with_salt(
        rows.join(tiles, "area"), f"_{side}_block", F.col(f"_{side}_blocks")
    )
    other_blocks = F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_blocks") - 1))
    return salted_rows.select(
        *rows.columns, f"_{side}_block", other_blocks.alias(f"_{other_side}_block")
    )


def area_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Perform a many-to-many inner join on the geohash ``area`` column.

    Both sides of a dense area are split into blocks. Each pair of blocks (a tile) has its own join key, which
    distributes the area's output across the cluster. Rows in unmatched areas are dropped before the shuffle.
    Both inputs are read twice, the first time to count rows per area.
    """
    tiles = _plan_tiles(left, right)
    keys = ["area", "_left_block", "_right_block"]
    # Fix the partition count so that AQE does not coalesce partitions with small input but large output.
    num_partitions = shuffle_partitions(left.sparkSession)
    left_tiled = _replicate_to_tiles(left, tiles, "left", "right").repartition(
        num_partitions, *keys
    )
    right_tiled = _replicate_to_tiles(right, tiles, "right", "left").repartition(
        num_partitions, *keys
    )
    return left_tiled.join(right_tiled.hint("merge"), keys).drop(
        "_left_block", "_right_block"
    )


def merge_group() -> Column:
    """Return an extra grouping key for two-stage sketch aggregation, so no single task merges every sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")
