"""Assertions that compare a Spark DataFrame with expected rows or a DuckDB query result."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.sources.tables import SCHEMAS, table_path

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def _fetch_arrow_table(df: DataFrame) -> pa.Table:
    """Collect a DataFrame to Arrow with naive UTC timestamps, regardless of the local time zone."""
    table = df.toArrow()
    columns = [
        column.cast("timestamp[us]") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables contain the same rows, ignoring order.

    Rows are sorted by non-float columns first so that floating-point error doesn't reorder them.
    """
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}: {actual.slice(0, 12).to_pylist()}"
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        values = actual_col.to_numpy(), expected_col.to_numpy()
        if pa.types.is_floating(field.type):
            equal = np.isclose(*values, rtol=1e-9, atol=1e-9)
        else:
            equal = np.equal(*values)
        both_null = actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
        mismatch = np.flatnonzero(~(equal | both_null))[:1]
        assert (
            not mismatch.size
        ), f"got {actual.take(mismatch).to_pylist()}, expected {expected.take(mismatch).to_pylist()}"


def assert_rows(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = _fetch_arrow_table(df)
    if isinstance(expected, DataFrame):
        _assert_tables_equal(actual, _fetch_arrow_table(expected))
    else:
        rows = [dict(zip(df.columns, row, strict=True)) for row in expected]
        _assert_tables_equal(actual, pa.Table.from_pylist(rows, actual.schema))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        _assert_tables_equal(_fetch_arrow_table(df), expected.to_arrow_table())
