"""Upsert newer exports into the current customers and review metrics (ratings and votes).

Each merge commits a new version of its target, so a failed run leaves the previous version readable.
Read a target with :func:`review_lakehouse.sources.versions.read_current`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.layers.bronze import read_review_export
from review_lakehouse.operators.merge import merge_by_key
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    CUSTOMER,
    CUSTOMER_ATTRIBUTES,
    INT,
    TEXT,
    build_schema,
)
from review_lakehouse.sources.delimited import read_tsv
from review_lakehouse.sources.tables import read_table
from review_lakehouse.sources.versions import VersionedTable

MERGED_CUSTOMER = build_schema(*CUSTOMER, change_kind=TEXT)
MERGED_REVIEW = build_schema(
    review_id=TEXT,
    star_rating=INT,
    helpful_votes=INT,
    total_votes=INT,
    change_kind=TEXT,
)

# Vote counts only increase, so the version of a review with the most votes is the latest.
_METRIC_COLUMNS = ("total_votes", "helpful_votes", "star_rating")


def upsert_customers(
    export: DataFrame, bronze_customers: DataFrame, target: str
) -> DataFrame:
    """Upsert an export into ``target``, backfilling missing customers from bronze. Never deletes customers."""
    bronze, export = (
        df.filter(col("customer_id").isNotNull()).select(*CUSTOMER.names)
        for df in (bronze_customers, export)
    )
    table = VersionedTable(export.sparkSession, target, MERGED_CUSTOMER)
    return _merge(table, bronze, export, "customer_id", CUSTOMER_ATTRIBUTES)


def upsert_reviews(
    export: DataFrame, bronze_reviews: DataFrame, target: str
) -> DataFrame:
    """Upsert a typed export into ``target``, backfilling missing reviews with their latest bronze version."""
    bronze = bronze_reviews.filter(all_non_empty("review_id")).select(
        "review_id", "review_timestamp", *_METRIC_COLUMNS
    )
    incoming = export.select("review_id", *_METRIC_COLUMNS).filter(
        all_non_empty("review_id")
    )
    return _merge(
        VersionedTable(export.sparkSession, target, MERGED_REVIEW),
        bronze,
        incoming,
        "review_id",
        _METRIC_COLUMNS,
    )


def _merge(
    table: VersionedTable,
    bronze: DataFrame,
    export: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge the export with the existing and bronze rows, and commit a new table version.

    The ``merged`` flag is compared first, so previously merged rows take precedence over bronze rows.
    """
    previously_merged = table.latest().select(
        lit(True).alias("merged"), key_col, *value_cols
    )
    existing = bronze.select(lit(False).alias("merged"), "*").unionByName(
        previously_merged, allowMissingColumns=True
    )
    table.commit(merge_by_key(existing, export, key_col, value_cols))
    return table.latest()


def refresh_customers(
    spark: SparkSession, source: str, bronze_customers: str, target: str
) -> DataFrame:
    """Merge a newer TSV customer export into the current customers, recording what changed for each."""
    export = read_tsv(spark, source, CUSTOMER)
    return upsert_customers(
        export, read_table(spark, bronze_customers, CUSTOMER), target
    )


def refresh_reviews(
    spark: SparkSession, source: str, bronze_reviews: str, target: str
) -> DataFrame:
    """Merge a newer TSV review export into the current ratings and votes, recording what changed."""
    export = read_review_export(spark, source)
    return upsert_reviews(
        export, read_table(spark, bronze_reviews, BRONZE_REVIEW), target
    )
