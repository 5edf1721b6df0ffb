"""Helpers for comparing results and for building small tables."""

import gzip
import math
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from review_lakehouse.plans.dataset import TABLES
from review_lakehouse.schemas import REVIEW
from review_lakehouse.sources.tables import create_dataframe

# Force small tables through the large-data code paths: disable broadcast joins and salt hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.reviewLakehouse.hotKeyRows": "20",
}


def at(seconds: float) -> datetime:
    return datetime(2024, 3, 4, 12, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def review(**overrides) -> dict:
    """Build a valid, verified review. Like the customers and messages below, it is synthetic test data."""
    return {
        "marketplace": "US",
        "customer_id": "c1",
        "review_id": "r1",
        "product_id": "p1",
        "product_parent": "parent1",
        "product_title": "Paper Kite",
        "product_category": "Toys",
        "star_rating": 5,
        "helpful_votes": 1,
        "total_votes": 2,
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Flies well",
        "review_body": "Went up at the first try.",
        "purchase_date": date(2022, 6, 1),
        "review_timestamp": at(0),
        "delivery_no": 1,
    } | overrides


def customer(**overrides) -> dict:
    return {
        "customer_id": "c1",
        "customer_name": "Test Person",
        "gender": "F",
        "date_of_birth": "1990-01-01",
        "city": "Testville",
        "state": "OH",
    } | overrides


def line(**overrides) -> str:
    fields = review(**overrides)
    return "\t".join(
        "" if fields[name] is None else str(fields[name]) for name in REVIEW.names
    )


def record(offset: int, value: str | bytes | None, **overrides) -> dict:
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "reviews",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": at(0),
        "timestamp_type": 0,
    } | overrides


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return create_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def append(
    spark: SparkSession, folder: str, schema: StructType, rows: list[dict]
) -> str:
    """Append the rows to a folder as a single Parquet file."""
    create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(folder)
    return folder


def write_export(
    folder: str, schema: StructType, lines: list[str], filename: str = "export.tsv.gz"
) -> str:
    Path(folder).mkdir(exist_ok=True)
    content = "".join(f"{text}\n" for text in ["\t".join(schema.names), *lines])
    Path(folder, filename).write_bytes(gzip.compress(content.encode()))
    return folder


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each data file under a folder, keyed by path."""
    return {str(file): file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def get_physical_plan(df: DataFrame, execute: bool = False) -> str:
    """Return the physical plan. If ``execute`` is set, run the query first to get the final adaptive plan."""
    if execute:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return in_order(rows)


def in_order(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
