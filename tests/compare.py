"""Helpers for comparing DataFrames with DuckDB query results and plain Python values."""

import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def shared_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def plain(value):
    """Normalize timestamps to naive UTC, floats to 10 significant digits and dicts to hashable tuples."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return value


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: plain(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row tuple, optionally selecting only the given columns."""
    return Counter(
        tuple(row[name] for name in columns or row) for row in collect_records(data)
    )


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_glob)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = query_duckdb(sql, data_dir)
    assert result_df.columns == expected.column_names
    actual_rows = row_multiset(result_df)
    expected_rows = row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
