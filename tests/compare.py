"""DataFrame assertions that ignore row order and compare floats with a tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as epoch microseconds."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast(_to_comparable_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the SQL result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert _describe_type(actual_table.schema) == _describe_type(expected_table.schema)
    assert_rows_equal(actual_table, collect_rows(expected_table))


def _to_comparable_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_list(dtype):
        return pa.list_(_to_comparable_type(dtype.value_type))
    return pa.int64() if pa.types.is_timestamp(dtype) else dtype


def _describe_type(dtype: pa.Schema | pa.DataType) -> object:
    if isinstance(dtype, pa.Schema | pa.StructType):
        return [(field.name, _describe_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype):
        return ("list", _describe_type(dtype.value_type))
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by the exact values first, so that floating-point error rarely affects the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        _float_sort_key(value) for value in row if isinstance(value, float | list)
    ]


def _float_sort_key(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_float_sort_key, value))
    return f"{value:.7e}" if isinstance(value, float) else ""


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
