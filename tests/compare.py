"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

TOLERANCE = 1e-9


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF, or single-partition sort or window."""
    plan = (
        df._jdf.queryExecution().executedPlan().toString()
    )  # Capturing stdout would mix plans across threads.
    assert not re.search(
        r"Cartesian|NestedLoop|BatchEvalPython|Sort .*\n.*Exchange SinglePartition",
        plan,
    ), plan


@contextmanager
def checking_stored_steps() -> Iterator[None]:
    """Run `assert_scalable_plan` on every checkpointed or written DataFrame, since the final plan omits them."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def check_plan(df: DataFrame) -> DataFrame:
        assert_scalable_plan(df)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", lambda df: checkpoint(check_plan(df)))
        patch.setattr(DataFrame, "write", property(lambda df: write(check_plan(df))))
        yield


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name], tolerance) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
