"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a canonical sort order."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order, including duplicates. Doubles use a tolerance as summation order may vary."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return found == wanted


def _sort_key(value) -> tuple:
    if isinstance(value, int | float):
        return (1, round(value + 1.3e-7, 5) if value % 1 else value)
    return (0, "") if value is None else (2, str(value))
