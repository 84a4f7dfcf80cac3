"""Helpers for comparing Spark results with each other and with their reference SQL queries."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from termloom.plans.definitions import build_sql_statement
from termloom.sources.tables import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(folder, f"{name}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def run_reference_query(folder: str, name: str) -> list[dict]:
    """Run the named reference query and return its rows as dicts."""
    relation = connect_duckdb(folder).sql(build_sql_statement(name))
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_matches_reference_query(result: DataFrame, folder: str, name: str) -> int:
    """Check columns, types and the exact multiset of rows against ``NAME.sql``; return the row count."""
    return assert_matches_sql(result, folder, build_sql_statement(name))


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> int:
    """Check columns, types and the exact multiset of rows against a SQL query; return the row count."""
    connection = connect_duckdb(folder)
    connection.register("actual", result.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual, expected = connection.sql("FROM actual"), connection.sql("FROM expected")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    extra_rows = connection.sql(
        "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
    ).fetchall()
    missing_rows = connection.sql(
        "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {extra_rows}, missing {missing_rows}"
    return len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
