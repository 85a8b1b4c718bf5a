"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
import re
from pathlib import Path

import duckdb

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql, ignored_columns=()):
    """Assert that schema and rows match, including row order if the query ends in ORDER BY."""
    df = df.drop(*ignored_columns)
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, SPARK_TYPES[sql_type]) for name, sql_type, *_ in sql_schema
    ]
    is_ordered = re.search(r"ORDER BY [\w, ]+\s*\)?\Z", sql) is not None
    assert_same_rows(
        [tuple(row) for row in df.collect()], run_sql(data_dir, sql), is_ordered
    )


def assert_same_rows(actual, expected, check_order=False):
    if not check_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
