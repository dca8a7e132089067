"""Helpers for comparing a job's result with its reference SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def row_counts(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with timestamps as microseconds and floats rounded."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 12) if isinstance(value, float) else value

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return Counter(zip(*(map(normalize, column.to_pylist()) for column in columns)))


def diff_against_sql(result_df: DataFrame, sql: str, data_dir: str) -> dict[str, list]:
    """Return mismatched column lists or a sample of differing rows; empty if the results match."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    if actual.column_names != expected.column_names:
        return {
            "columns": actual.column_names,
            "expected columns": expected.column_names,
        }
    actual_rows = row_counts(actual)
    expected_rows = row_counts(expected)
    diffs = {
        "unexpected": actual_rows - expected_rows,
        "missing": expected_rows - actual_rows,
    }
    return {kind: list(rows.items())[:5] for kind, rows in diffs.items() if rows}
