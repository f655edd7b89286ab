"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from skyledger.sources.inputs import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, expected_sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows (including duplicates) exactly match the SQL result. Return the row count."""
    arrow_table = actual_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", arrow_table)
        connection.execute(f"CREATE TABLE expected AS {expected_sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        extra = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    return len(arrow_table)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
