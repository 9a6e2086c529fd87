"""Test helpers for comparing DataFrames with DuckDB results and with each other."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paytally.sources.tables import SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def run_sql(data_dir, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 12)
        return value.timestamp() if isinstance(value, datetime) else value

    columns = (
        map(normalize_value, column.to_pylist())
        for column in to_arrow_table(data).columns
    )
    return Counter(zip(*columns))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    assert not extra_rows and not missing_rows, (
        f"{extra_rows.total()} surplus rows, such as {list(extra_rows)[:3]}; "
        f"{missing_rows.total()} lacking rows, such as {list(missing_rows)[:3]}"
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
