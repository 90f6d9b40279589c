"""Helpers for comparing a DataFrame with a SQL query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("sensor_files", "sensor_lines", "depth_sheet", "aux_lines", "aux_depths")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB against the landing tables in `data_dir`."""
    with duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(statement).to_arrow_table()


def read_csv_parts(output_dir: Path) -> pd.DataFrame:
    """Read and concatenate CSV part files in file name order."""
    return pd.concat(
        map(pd.read_csv, sorted(output_dir.glob("*.csv"))), ignore_index=True
    )


def _normalize_type(column_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(column_type):
        return pa.timestamp("us")
    return (
        pa.list_(column_type.value_type)
        if pa.types.is_list(column_type)
        else column_type
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    columns = (
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    )
    return sorted(zip(*columns), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types and all rows match, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
