"""Date and timestamp helpers. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text_col: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exactly ``yyyy-MM-dd`` format.

    A plain cast would also accept ``2024``, ``2024-1-9`` and ``2024-01-09 or so``.
    """
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{_ISO_DATE}' THEN try_to_date({text_col}) END"
    )


def with_parsed_date(df: DataFrame, output_col: str, text_col: str) -> DataFrame:
    """Add ``parse_iso_date(text_col)`` as ``output_col``, parsing once regardless of how often it is referenced."""
    # Spark inlines a regular column's expression into each filter on it, but does not inline generators.
    return df.withColumn(output_col, F.explode(F.array(parse_iso_date(text_col))))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def explode_date_range(
    df: DataFrame, output_col: str, start: Column | str, end: Column | str
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    # Use day numbers because Spark computes date sequences via timestamps in the session time zone.
    exploded_df = df.withColumn(
        output_col, F.explode(F.sequence(F.unix_date(start), F.unix_date(end)))
    )
    return exploded_df.withColumn(output_col, F.date_from_unix_date(output_col))


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp to midnight."""
    return F.expr(f"CAST(CAST({timestamp_col} AS date) AS timestamp_ntz)")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(timestamp_col) + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds as a double, for bucketing rows by time."""
    return seconds_between(timestamp_literal(EPOCH), F.col(timestamp_col)).cast(
        "double"
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds without losing precision."""
    return (
        seconds_between(timestamp_literal(EPOCH), F.col(timestamp_col)) * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return (
        timestamp_literal(EPOCH) + F.make_dt_interval(secs=F.lit("0.000001")) * micros
    )


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to naive UTC, as stored in the tables. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would apply the local time zone and prevent predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")
