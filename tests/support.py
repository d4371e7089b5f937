"""Helpers for building small test DataFrames and comparing results."""

import io
import math
import threading
from contextlib import contextmanager, redirect_stdout
from functools import cache

import duckdb

from wattmill.sources.tables import SCHEMAS, column_types, table_path
from wattmill.specs import spec_sql

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
}


def get_duckdb_connection(data_dir):
    """Return a cached per-thread DuckDB connection with a view for each source table."""
    return _connect_duckdb(data_dir, threading.get_ident())


@cache
def _connect_duckdb(data_dir, thread):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
    return connection


def query_spec(data_dir, spec_name, statement="SELECT * FROM spec"):
    """Run a statement in DuckDB with the named SQL spec available as the CTE `spec`."""
    return get_duckdb_connection(data_dir).sql(
        f"WITH spec AS ({spec_sql(spec_name)}) {statement}"
    )


def table(spark, schema, rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    schema = SCHEMAS.get(schema, schema)
    columns = list(column_types(schema))
    assert all(set(row) <= set(columns) for row in rows)
    return spark.createDataFrame(
        [[row.get(column) for column in columns] for row in rows], schema
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(rows):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def _sorted_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [round(value, 5) for value in row if isinstance(value, float)],
            repr(row),
        )

    if hasattr(rows, "sparkSession"):
        rows = rows.collect()
    elif isinstance(rows, duckdb.DuckDBPyRelation):
        rows = rows.fetchall()
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert DataFrames, DuckDB results or lists match in any row order (float tolerance 1e-9)."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_spec(result, data_dir, spec_name):
    """Assert that a DataFrame's column names, types and rows match the named SQL spec."""
    expected = query_spec(data_dir, spec_name)
    assert result.columns == expected.columns
    types = [
        DUCKDB_TYPES.get(type_name, type_name.upper()) for _, type_name in result.dtypes
    ]
    assert types == [str(column_type) for column_type in expected.types]
    assert_same_rows(result, expected)
