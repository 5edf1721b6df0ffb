"""Catalog helpers for temporary views, external tables and table metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER, GOLD_FACT, SILVER_REVIEW
from review_lakehouse.sources import storage
from review_lakehouse.sources.tables import require_format
from review_lakehouse.sources.versions import get_current_folder

GOLD_TABLE = "gold.fact_review"


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_over_views(
    spark: SparkSession, query: str, args: dict | None = None, **views: DataFrame
) -> DataFrame:
    """Register batch or streaming DataFrames as temp views, then run SQL with the named parameters ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args)


def prepare_table_registration(spark: SparkSession, name: str) -> None:
    """Create the database for ``database.table`` if needed and drop any existing external table of that name.

    Data files are left untouched. Managed tables are rejected because dropping one deletes its data.
    """
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Create or replace an external table over existing files and return it as a DataFrame.

    A versioned table is registered at its latest version. Streaming output exposes only committed files.
    """
    require_format(spark, location, table_format)
    location = get_current_folder(spark, location)
    # Read first so that a missing data source fails before the existing table is dropped. This also adds
    # any partition columns missing from the schema. Delta tables store their own schema and partitioning.
    columns_ddl = partition_columns = ""
    if table_format == "delta":
        spark.read.load(location, table_format)
    else:
        if storage.exists(spark, location):
            schema = spark.read.load(location, table_format, schema).schema
        columns_ddl = f"({schema.toDDL()})"
        partition_columns = ", ".join(
            map(quoted, _discover_partition_columns(spark, location))
        )
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    prepare_table_registration(spark, name)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) {columns_ddl} USING {table_format} {partition_clause} LOCATION :location",
        {"name": name, "location": storage.qualify_path(spark, location)},
    )
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh a catalog table's cached file listing and read it, including newly added files."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return partition column names from a table's Hive-style ``name=value`` folders, outermost first."""
    subfolders = storage.matching(spark, f"{folder}/*=*")
    if not subfolders:
        return []
    return [
        subfolders[0].rpartition("/")[2].partition("=")[0],
        *_discover_partition_columns(spark, subfolders[0]),
    ]


def table_definition(spark: SparkSession, name: str) -> str:
    """Return a table's ``CREATE TABLE`` statement."""
    return spark.sql("SHOW CREATE TABLE IDENTIFIER(:name)", {"name": name}).first()[0]


def declare_layers(
    spark: SparkSession, bronze_reviews: str, bronze_customers: str, silver_reviews: str
) -> dict[str, str]:
    """Register the bronze and silver folders as external tables and return each table's DDL."""
    tables = {
        "bronze.reviews": (BRONZE_REVIEW, bronze_reviews),
        "bronze.customers": (CUSTOMER, get_current_folder(spark, bronze_customers)),
        "silver.reviews": (SILVER_REVIEW, silver_reviews),
    }
    for name, (schema, location) in tables.items():
        register_external_table(spark, name, schema, location)
    return {name: table_definition(spark, name) for name in tables}


def declare_gold(
    spark: SparkSession, location: str, table_format: str = "delta"
) -> dict[str, str]:
    """Register the gold fact as an external table and return its DDL. ``table_format`` must match the data."""
    register_external_table(spark, GOLD_TABLE, GOLD_FACT, location, table_format)
    return {GOLD_TABLE: table_definition(spark, GOLD_TABLE)}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type, row count and non-null count in a single scan."""
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(quoted(name)).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
