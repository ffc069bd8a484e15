"""Helpers for running reference SQL queries and comparing tables regardless of row order."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.plans.catalog import JOBS
from routepulse.plans.sql import build_query


def run_reference_sql(
    data_dir: str, name: str, overrides: Mapping[str, str] | None = None
) -> list[dict]:
    """Run the named reference query in DuckDB on the tables in `data_dir` and return its rows."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            db.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(db.sql(build_query(name, overrides))).to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with nulls last."""
    tuples = map(tuple, df.selectExpr(*columns or ["*"]).collect())
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def _extract_floats(value, floats: list):
    if isinstance(value, float):
        floats.append(value)
        return float
    if isinstance(value, dict):
        return {key: _extract_floats(item, floats) for key, item in value.items()}
    if isinstance(value, list):
        return [_extract_floats(item, floats) for item in value]
    return value


def _normalize_rows(table: DataFrame | Iterable[dict]) -> list[tuple[str, list[float]]]:
    normalized = []
    for row in rows(table) if isinstance(table, DataFrame) else table:
        floats: list[float] = []
        normalized.append((repr(_extract_floats(row, floats)), floats))
    return sorted(normalized)


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert equal column order and equal rows in any order, comparing floats to ten digits."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    for (row, floats), (expected_row, expected_floats) in zip(actual, expected):
        assert row == expected_row
        if floats != expected_floats:
            assert np.allclose(floats, expected_floats, rtol=1e-10, atol=1e-8), row
    assert len(actual) == len(expected)


def read_live_folders(root: Path) -> list[Path]:
    """Read an output's live folders directly from its manifest, as an external reader would."""
    return [root / line for line in (root / "_LIVE").read_text().splitlines()]


@contextmanager
def running(
    spark, data_dir: str, names: Iterable[str]
) -> Iterator[Callable[[str], list[dict]]]:
    """Start the named jobs and yield a function that returns a job's rows by name.

    The jobs run concurrently because at this scale they spend most of their time waiting.
    """
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda job: rows(job(spark, data_dir)), JOBS[name])
        for name in names
    }
    try:
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
