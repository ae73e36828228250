"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value):
    return f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        if left != right and not (
            len(left) == len(right) and all(map(_values_equal, left, right))
        ):
            raise AssertionError(
                f"Found {str(left)[:2000]}\nwanted {str(right)[:2000]}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(query, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    # Most results match exactly, which Arrow checks much faster than a row-by-row comparison.
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_rows_equal(actual, expected)
