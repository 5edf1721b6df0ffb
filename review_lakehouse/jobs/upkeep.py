"""Silver table maintenance: compaction by year and review backfills for late-arriving customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.readwriter import DataFrameWriter

from review_lakehouse.layers.silver import (
    read_customers,
    recovery_staging_path,
    silver_reviews,
)
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    CUSTOMER,
    INT,
    SILVER_REVIEW,
    build_schema,
)
from review_lakehouse.sources import storage
from review_lakehouse.sources.delimited import read_tsv
from review_lakehouse.sources.tables import read_table, require_row_count

SILVER_BY_YEAR = build_schema(*SILVER_REVIEW, purchase_year=INT)
ROWS_PER_FILE = 2_000_000


def _writer_by_year(silver: DataFrame, rows_per_file: int) -> DataFrameWriter:
    """Return a writer partitioned by purchase year.

    Rebalancing by month coalesces small months into one task and splits skewed months across tasks.
    """
    month = trunc("purchase_date", "month")
    rebalanced = (
        silver.withColumn("month", month).hint("rebalance", "month").drop("month")
    )
    writer = rebalanced.withColumn("purchase_year", F.year("purchase_date")).write
    return writer.partitionBy("purchase_year").option(
        "maxRecordsPerFile", rows_per_file
    )


def compact_silver(
    spark: SparkSession,
    source: str,
    target: str,
    year: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact small silver files into a table partitioned by purchase year, and validate the row count.

    If ``year`` is set, only that partition is overwritten and the others are left untouched.
    """
    storage.require_disjoint_paths(spark, source, target)
    silver = read_table(spark, source, SILVER_REVIEW)
    partition_filter = lit(True)
    if year is not None:
        # A date range predicate is pushed down to the scan, whereas a filter on year() is not.
        silver = silver.filter(
            col("purchase_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        partition_filter = col("purchase_year") == year
    writer = _writer_by_year(silver, rows_per_file).mode("overwrite")
    writer.option(
        "partitionOverwriteMode", "static" if year is None else "dynamic"
    ).parquet(target)

    compacted = read_table(spark, target, SILVER_BY_YEAR)
    require_row_count(
        compacted.filter(partition_filter).count(),
        silver.count(),
        f"compaction into {target}",
    )
    return compacted


def append_recovered_reviews(
    reviews: DataFrame, customers: DataFrame, export: DataFrame, silver: str
) -> DataFrame:
    """Append verified reviews to silver for customers found only in the newer export, and return those reviews.

    Silver may be unpartitioned, partitioned by year, or written by the silver stream. In the last case the
    rows are staged for the next micro-batch, and the stream should already be caught up with bronze.
    Previously recovered reviews are skipped, so reruns are idempotent.
    """
    spark = reviews.sparkSession
    join_keys = ["customer_id"]
    late_customers = lookup_join(
        export, customers.select(join_keys).distinct(), join_keys, "left_anti"
    )
    late_customers = storage.materialize(late_customers, "late-customers")

    target = silver
    existing = read_table(spark, silver, SILVER_REVIEW)
    if storage.exists(spark, f"{silver}/_spark_metadata"):
        target = recovery_staging_path(silver)
        existing = existing.unionByName(read_table(spark, target, SILVER_REVIEW))

    # Wrap the composite key in a struct so the join is null-safe for review IDs.
    review_key = struct("customer_id", "review_id", "review_timestamp").alias(
        "identity"
    )
    existing_keys = (
        lookup_join(
            existing,
            late_customers.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .select(review_key)
        .distinct()
    )
    existing_keys = storage.materialize(existing_keys, "present-reviews")
    candidates = storage.materialize(
        silver_reviews(reviews, late_customers), "lost-reviews"
    )
    recovered = lookup_join(
        candidates.select("*", review_key), existing_keys, ["identity"], "left_anti"
    ).drop("identity")

    year_partitions = storage.matching(spark, f"{target}/purchase_year=*")
    writer = (
        _writer_by_year(recovered, ROWS_PER_FILE)
        if year_partitions
        else recovered.write
    )
    writer.mode("append").parquet(target)
    return recovered


def backfill_silver(
    spark: SparkSession, reviews: str, customers: str, export: str, silver: str
) -> DataFrame:
    """Backfill verified reviews that are missing from silver because their customer arrived in a later export."""
    return append_recovered_reviews(
        read_table(spark, reviews, BRONZE_REVIEW),
        read_customers(spark, customers),
        read_tsv(spark, export, CUSTOMER),
        silver,
    )
