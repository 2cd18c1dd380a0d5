"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from airtrace import catalog

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def select(data_dir, query):
    """Expand the library's ``$name`` subqueries, run the query in DuckDB and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(catalog.expand_sql(query)).fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` matches the query's column names, types and rows. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        types = [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
        assert types == [str(dtype) for dtype in expected.types]
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
        return len(rows)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def brute_force_components(edges):
    """Compute the connected components of an edge list by brute force."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def list_data_files(directory):
    """Return the relative paths of the Parquet files visible to a reader of ``directory``."""
    paths = (
        path.relative_to(directory) for path in Path(directory).rglob("part-*.parquet")
    )
    return {str(path) for path in paths if not str(path).startswith(("_", "."))}


def rows_on_disk(directory):
    """Count the rows in all Parquet files under ``directory``, including hidden ones."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    doubles = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact, [value is None for value in row], doubles


def _values_match(a, b):
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
