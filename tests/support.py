"""Helpers for loading test data, configuring Spark and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.limits import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY

# Low thresholds that force the large-scale query plans even on a tiny ledger.
LARGE_SCALE_CONFIG = {
    MAX_GROUP_ROWS_KEY: "25",
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def load_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the tables in `data_dir` loaded.

    The tables are materialized because direct Parquet scans rely on statistics that ignore NaN.
    """
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create(table_path.stem)
    return connection


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot misalign them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_is_close, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"


def assert_matches_sql(result_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), result_df.dtypes
    assert_same_rows(result_df.collect(), expected.fetchall())
