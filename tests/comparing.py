"""Helpers for comparing job results with their SQL definitions and with each other."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywright.catalog import get_sql_definition
from tallywright.sources.schemas import SOURCE_SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def get_sort_key(row: tuple) -> str:
        return repr(
            [
                value
                for value, field in zip(row, table.schema)
                if not pa.types.is_floating(field.type)
            ]
        )

    def normalize_timezone(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return sorted(
        zip(*[map(normalize_timezone, column.to_pylist()) for column in table.columns]),
        key=get_sort_key,
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql_definition(result_df: DataFrame, job, source_dir: str) -> None:
    """Assert that ``result_df`` equals the output of the job's SQL definition run over ``source_dir``."""
    assert_tables_equal(result_df, run_sql(get_sql_definition(job), source_dir))
