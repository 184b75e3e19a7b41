"""Helpers for comparing a job's output with reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Force small inputs to use the same plans as large ones: many partitions and shuffle joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def sql_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_reference_sql(job):
    """Return the query named after the job in its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(sql, table_dir):
    """Run a query over the Parquet tables in a directory and return its schema (as Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, sql, table_dir, ordered=False):
    expected_dtypes, expected_rows = run_sql(sql, table_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows, ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, comparing floats with a tolerance of 1e-9 and all other values exactly."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
