"""Helpers for Parquet tables, JSON extracts and small in-memory DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from review_lakehouse.sources import storage

# Spark's default JSON format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class RowCountError(RuntimeError):
    """Raised when the written row count does not match the expected count."""


def require_row_count(actual: int, expected: int, label: str) -> None:
    if actual != expected:
        raise RowCountError(f"{label}: expected {expected} rows, found {actual}")


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has a known size and needs no Python workers."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, selecting only the columns in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, with at most ``max_files`` new files per micro-batch."""
    if storage.is_file(spark, path):
        # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
        folder, _, file_name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*schema.names)


def require_format(spark: SparkSession, path: str, table_format: str) -> None:
    """Raise if a Delta table is accessed as plain files.

    Bypassing the transaction log could expose stale data or corrupt the table.
    """
    if table_format != "delta" and storage.exists(spark, f"{path}/_delta_log"):
        raise ValueError(f"{path} holds a Delta table, not {table_format} files")


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", table_format: str = "parquet"
) -> DataFrame:
    """Write a table and read it back. Mode ``error`` fails if the path already exists."""
    spark = df.sparkSession
    require_format(spark, path, table_format)
    df.write.save(path, table_format, mode)
    return (
        read_table(spark, path, df.schema)
        if table_format == "parquet"
        else spark.read.load(path, table_format)
    )


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write JSON Lines, verify that output files exist, and read them back."""
    spark = df.sparkSession
    df.write.mode(mode).options(**_JSON_OPTIONS).json(path)
    if not storage.matching(spark, f"{path}/part-*"):
        raise FileNotFoundError(f"no JSON files were written to {path}")
    return (
        spark.read.schema(df.schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )
