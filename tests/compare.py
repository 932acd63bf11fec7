"""Compare Spark results with DuckDB's over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_ignoring_ids(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Like ``assert_same_result``, but only require ``id`` values to be positive and unique."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    ids = actual["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(row_id > 0 for row_id in ids)
    assert_same_result(actual.drop_columns("id"), expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        is_tz_aware = pa.types.is_timestamp(data_type) and data_type.tz
        return "timestamp" if is_tz_aware else str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts nulls first, then NaNs, then all other values."""
    return tuple(
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
