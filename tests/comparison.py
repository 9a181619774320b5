"""Test helpers for comparing results as multisets of rows and inspecting query plans."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from staypipe.session import temporary_settings


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with _connect(data_dir) as connection:
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def write_sql(statement: str, data_dir: str, destination: Path) -> None:
    """Write the result of a DuckDB statement as a Parquet file."""
    with _connect(data_dir) as connection:
        connection.execute(f"COPY ({statement}) TO '{destination}' (FORMAT parquet)")


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first and floats last, so rounding error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(v), 0 if math.isnan(v) else round(v, 7))
        for v in row
        if isinstance(v, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{str(actual_row)[:400]} is not {str(expected_row)[:400]} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert actual.columns == columns, f"{actual.columns} are not {columns}"
    assert_same_rows(actual, expected)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame collected, counted or written inside the block."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(
        action: Callable[[DataFrame], object],
    ) -> Callable[[DataFrame], object]:
        def wrapper(df: DataFrame) -> object:
            # Actions run concurrently, so their plans cannot be captured from stdout.
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        patch.setattr(
            dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
        )
        patch.setattr(dataframe_cls, "count", with_plan_capture(dataframe_cls.count))
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        yield plans
