"""Helpers for comparing a Spark result with a DuckDB query over the same archive tables."""

import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.schemas import ARCHIVE_TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for name in ARCHIVE_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch(sql: str, data_dir: str, **tables: pa.Table) -> list[dict]:
    """Run `sql` against the tables in `data_dir` and any extra `tables`, and return the rows."""
    with connect_duckdb(data_dir) as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql)).to_pylist()


def _normalize_column_types(
    columns: Iterable[tuple[str, str]],
) -> list[tuple[str, str]]:
    """Strip decimal precision and map HUGEINT to BIGINT, since DuckDB widens the types of sums."""
    return [
        (name, re.sub(r"DECIMAL\(\d+,", "DECIMAL(", dtype).replace("HUGEINT", "BIGINT"))
        for name, dtype in columns
    ]


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the query's rows, columns and types, ignoring extra columns."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", actual)
        conn.execute(f"CREATE TABLE expected AS {sql}")
        expected_cols = [
            row[:2] for row in conn.execute("DESCRIBE expected").fetchall()
        ]
        expected_names = [name for name, _ in expected_cols]
        actual_cols = [row[:2] for row in conn.execute("DESCRIBE actual").fetchall()]
        assert _normalize_column_types(
            column for column in actual_cols if column[0] in expected_names
        ) == _normalize_column_types(expected_cols)

        # Sums of doubles depend on summation order, so compare them in single precision.
        select_list = ", ".join(
            f'"{name}"::FLOAT' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in expected_cols
        )

        def except_all(left: str, right: str) -> list[tuple]:
            diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            return conn.execute(f"SELECT COLUMNS(*)::TEXT FROM ({diff_sql})").fetchall()

        missing = except_all("expected", "actual")
        extra = except_all("actual", "expected")
        assert not missing and not extra, (
            f"{len(missing)} rows missing, such as {missing[:2]}; "
            f"{len(extra)} unexpected, such as {extra[:2]}"
        )
