"""Strict numeric parsing and guards against NaN, infinity and null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"


def finite_sql(value_col: str) -> str:
    """Return a SQL predicate rejecting NaN and infinity. Spark sorts NaN above infinity, so one check covers both."""
    return f"abs({value_col}) < double('Infinity')"


def is_finite(value_col: str) -> Column:
    return F.expr(finite_sql(value_col))


def finite_or_null(value_col: str) -> Column:
    return F.expr(f"CASE WHEN {finite_sql(value_col)} THEN {value_col} END")


def sum_or_zero(value_col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value_col), F.lit(0))


def parse_decimal(text_col: str) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces. Returns null for ``NaN``, ``5,1``, ``1d`` etc."""
    cast_sql = f"try_cast({text_col} AS double)"
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{_DECIMAL}' AND {finite_sql(cast_sql)} THEN {cast_sql} END"
    )


def parse_bigint(text_col: str) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer. Returns null for any other input."""
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{_INTEGER}' THEN try_cast({text_col} AS bigint) END"
    )
