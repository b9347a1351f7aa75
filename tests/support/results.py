from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.made_up_tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the company tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
                table
            )
        return conn.sql(query).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order.

    Floats are compared with a small tolerance.
    """
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_tuples(result), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-15) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]
