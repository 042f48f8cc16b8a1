"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthcast.sources.tables import TABLE_NAMES


def connect(folder: str | Path | None = None) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_NAMES if folder else []:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with connect(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, with 1e-9 relative and absolute tolerances for doubles."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name}"
            arrays = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            diff_index = next(i for i, (a, b) in enumerate(zip(left, right)) if a != b)
            assert (
                actual.slice(diff_index, 1).to_pylist()
                == expected.slice(diff_index, 1).to_pylist()
            )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns, then by rounded doubles so floating-point noise compares as a tie."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    exact_keys = [
        f'"{f.name}"' for f in table.schema if not pa.types.is_floating(f.type)
    ]
    rounded_keys = [
        f'round(asinh("{f.name}"), 7)'
        for f in table.schema
        if pa.types.is_floating(f.type)
    ]
    with connect() as connection:
        connection.register("unsorted", table)
        order_by = ", ".join(exact_keys + rounded_keys)
        return connection.sql(
            f"SELECT * FROM unsorted ORDER BY {order_by}"
        ).to_arrow_table()


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Run `assert_same_rows` against plain tuples, using the column order and types of `actual`."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    rows = [dict(zip(table.schema.names, row, strict=True)) for row in expected]
    assert_same_rows(table, pa.Table.from_pylist(rows, table.schema))
