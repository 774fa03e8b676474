"""Test helpers for building small tables, querying a data directory with DuckDB, and comparing results."""

import math
import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from placeflow.queries.catalog import discover_queries, load_equivalent_sql
from placeflow.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MONDAY = date(2025, 1, 6)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def get_env_dir_or_skip(env_var: str) -> str:
    """Return the directory set in an environment variable, or skip the test if it is unset."""
    return os.environ.get(env_var) or pytest.skip(
        f"set {env_var} to run this test; see the README"
    )


def get_test_data_dir(scale: str) -> str:
    return os.path.join(get_env_dir_or_skip("TEST_DATA_DIR"), scale)


def at(iso_timestamp: str, **offset) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC) + timedelta(
        **offset
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given input table's schema, filling missing columns with null."""
    columns = {}
    for column, dtype in INPUT_SCHEMAS[table_name].items():
        values = [row.get(column) for row in rows]
        if dtype.startswith("decimal"):
            decimal_type = pa.decimal128(
                *map(int, dtype.removeprefix("decimal").strip("()").split(","))
            )
            columns[column] = pa.array(
                [None if value is None else Decimal(str(value)) for value in values],
                decimal_type,
            )
        else:
            columns[column] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`. Use `overrides` to add or replace tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'; SET threads = 2")
        for name in INPUT_SCHEMAS | overrides:
            conn.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else pq.read_table(f"{data_dir}/{name}.parquet")
                ),
            )
        return conn.sql(sql).to_arrow_table()


def run_equivalent_sql(
    data_dir: str, query_name: str, **overrides: pa.Table
) -> list[dict]:
    return run_sql(data_dir, load_equivalent_sql(query_name), **overrides).to_pylist()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))), key=_order
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark: SparkSession, data_dir: str, query_name: str) -> None:
    assert_same_rows(
        discover_queries()[query_name](spark, data_dir),
        run_equivalent_sql(data_dir, query_name),
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other and type(one) is type(other)


def _row_sort_key(row: dict) -> tuple:
    return _order(
        [value for value in row.values() if not isinstance(value, float)]
    ), _order(list(row.values()))


def _order(value) -> tuple:
    if isinstance(value, list | tuple):
        return "list", [_order(item) for item in value]
    return ("", 0) if value is None else (type(value).__name__, value)
