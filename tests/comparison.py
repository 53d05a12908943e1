"""Helpers for collecting Spark results and comparing them against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from motefield.sources.dataset import TABLE_SCHEMAS


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted nulls first. Timestamps are timezone-aware."""
    selected_df = df.select(*columns) if columns else df
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sort_rows(rows)


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of :func:`collect_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows) -> list[tuple]:
    """Sort expected rows and wrap floats in ``pytest.approx`` for comparison with :func:`collect_rows`."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in sort_rows(rows)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _strip_timezones(actual), _strip_timezones(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    tables = [
        table.sort_by([(name, "ascending") for name in exact_columns + float_columns])
        for table in (actual, expected)
    ]
    pd.testing.assert_frame_equal(
        *(table.select(exact_columns).to_pandas() for table in tables), check_exact=True
    )
    pd.testing.assert_frame_equal(
        *(table.select(float_columns).to_pandas() for table in tables),
        rtol=1e-9,
        atol=1e-9,
    )


def _strip_timezones(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
