"""Partition a table into ID ranges for parallel extraction."""

import logging
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.scratch import small_frame

log = logging.getLogger(__name__)

_BOUNDS_SCHEMA = "slice_no int, lower_id bigint, upper_id bigint, row_count bigint"


def _bucket_index(value_sql: str, split_points: Sequence[float]) -> Column:
    """Return the number of ascending ``split_points`` at or below the value, or 0 for null."""
    return F.expr(
        " + ".join(
            ["0", *(f"if({value_sql} >= {split}, 1, 0)" for split in split_points)]
        )
    )


def assign_equal_width_slices(df: DataFrame, num_slices: int = 10) -> DataFrame:
    """Add ``slice_no``, assigning each row to one of ``num_slices`` equal-width ID ranges. Null IDs go to slice 0."""
    min_id, max_id, row_count = df.agg(F.min("id"), F.max("id"), F.count("*")).first()
    log.info(
        "%d rows in %d ranges of the ids from %s to %s",
        row_count,
        num_slices,
        min_id,
        max_id,
    )
    # Python integers keep the split points exact even when the ID span would overflow 64 bits.
    split_points = (
        []
        if min_id is None
        else [
            min_id - (-i * (max_id - min_id + 1) // num_slices)
            for i in range(1, num_slices)
        ]
    )
    return df.withColumn(
        "slice_no",
        _bucket_index("id", [split for split in split_points if split <= max_id]),
    )


def compute_equal_count_bounds(
    df: DataFrame, num_slices: int = 10, accuracy: int = 1000
) -> DataFrame:
    """Compute ID bounds for ``num_slices`` ranges of nearly equal size, with the exact row_count of each.

    Each range covers (lower_id, upper_id]; a null bound is unbounded. A quantile sketch estimates the split
    points. It uses doubles, which lose precision for very large IDs, so the counting pass collects the IDs
    that equal a split point when cast to double (at most 2,048 each) and selects the bounds from those.
    The rank error of a bound is at most ``1 / accuracy`` of the rows.
    """
    spark = df.sparkSession
    ids = df.select("id").dropna()
    id_as_double = F.col("id").cast("double")
    quantiles = [i / num_slices for i in range(1, num_slices + 1)]
    split_points = ids.agg(
        F.percentile_approx(id_as_double, quantiles, accuracy)
    ).first()[0]
    if split_points is None:
        return small_frame(spark, [], _BOUNDS_SCHEMA)

    grouped = ids.groupBy(
        _bucket_index("double(id)", split_points),
        F.when(id_as_double.isin(split_points), F.col("id")),
    )
    group_stats = grouped.agg(
        F.max("id").alias("last"), F.count("*").alias("size")
    ).select("last", "size")
    max_ids, counts = zip(*sorted(group_stats.collect()))
    cumulative_counts = list(accumulate(counts))

    def find_boundary_index(split: float, quantile: float) -> int:
        matches = [i for i, max_id in enumerate(max_ids) if float(max_id) == split]
        return min(
            max(
                bisect_left(cumulative_counts, quantile * cumulative_counts[-1]),
                matches[0],
            ),
            matches[-1],
        )

    boundary_indices = [
        find_boundary_index(split, quantile)
        for split, quantile in zip(split_points[:-1], quantiles)
    ]
    bounds = [None, *(max_ids[i] for i in boundary_indices), None]
    row_offsets = [
        0,
        *(cumulative_counts[i] for i in boundary_indices),
        cumulative_counts[-1],
    ]
    ranges = [
        (i, bounds[i], bounds[i + 1], row_offsets[i + 1] - row_offsets[i])
        for i in range(num_slices)
    ]
    return small_frame(spark, ranges, _BOUNDS_SCHEMA)
