"""Deterministic sampling, row-limited previews and sketches for large tables."""

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.operators.skew import merge_group

_SAMPLE_HASH_BITS = 53


def _is_sampled(fraction: float, seed: int, *keys: Column | str) -> Column:
    """Build a predicate that is true with probability ``fraction`` and depends only on ``seed`` and ``keys``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 64 - _SAMPLE_HASH_BITS
    )
    return sample_hash < int(fraction * 2**_SAMPLE_HASH_BITS)


def _get_relative_path_depth(paths: list[str]) -> int:
    """Return the number of trailing path segments that identify each file, always including partition directories."""
    common_prefix = os.path.commonprefix([path.split("/")[:-1] for path in paths])
    while common_prefix and "=" in common_prefix[-1]:
        common_prefix = common_prefix[:-1]
    return max((path.count("/") + 1 - len(common_prefix) for path in paths), default=1)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet scan with probability ``fraction``. Duplicate rows are sampled independently.

    Sampling is keyed on the file path relative to the table root, the file size and the row index, so it is
    reproducible across clusters and table locations. Inputs that are not file-backed lack this metadata and are
    rejected; use ``DataFrame.sample`` for those, which is reproducible as long as partitioning is unchanged.
    """
    metadata = df.metadataColumn("_metadata")
    relative_path = F.substring_index(
        metadata["file_path"], "/", -_get_relative_path_depth(df.inputFiles())
    )
    return df.filter(
        _is_sampled(
            fraction, seed, relative_path, metadata["file_size"], metadata["row_index"]
        )
    )


def sample_hotels(bookings: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all bookings for a random ``fraction`` of hotels. Unlike row sampling, this preserves idle days."""
    return bookings.filter(
        F.col("hotel_id").isNotNull() & _is_sampled(fraction, seed, "hotel_id")
    )


def preview(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``max_rows`` arbitrary rows from a file scan, or all rows if there are fewer.

    A plain ``limit`` inside a larger plan makes every task send ``max_rows`` rows to a single partition. To
    avoid this, the scan starts with a few files and expands only while they contain too few rows.
    """
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    num_files = 1
    while num_files < len(file_names):
        subset = df.filter(
            df.metadataColumn("_metadata")["file_name"].isin(file_names[:num_files])
        ).limit(max_rows)
        if subset.count() == max_rows:
            return subset
        num_files *= 8
    return df.limit(max_rows)


def find_busy_hotels(bookings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return hotels that account for at least ``min_share`` of the bookings, with estimated_bookings.

    Uses a fixed-size frequent-items sketch instead of exact per-hotel counts. The error is below a quarter of
    the threshold, so no qualifying hotel is missed and none below half of ``min_share`` is returned.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        bookings.filter(F.col("hotel_id").isNotNull())
        .select("hotel_id", merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(hotel_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("bookings"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("bookings").alias("bookings"),
    )
    return (
        merged.select("bookings", F.inline("top"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("bookings"))
        .select(
            F.col("item").alias("hotel_id"), F.col("count").alias("estimated_bookings")
        )
    )
