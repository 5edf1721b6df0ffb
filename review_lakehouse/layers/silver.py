"""Silver layer: verified reviews enriched with customer attributes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from review_lakehouse.functions.reviews import is_verified
from review_lakehouse.operators.joins import join_stored_table
from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER, CUSTOMER_ATTRIBUTES
from review_lakehouse.sources import storage
from review_lakehouse.sources.catalog import prepare_table_registration
from review_lakehouse.sources.tables import read_table, write_table
from review_lakehouse.sources.versions import read_current

TOTALS = ("total_reviews", "rating_count", "rating_sum")

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def enrich_reviews(
    reviews: DataFrame,
    customers: DataFrame,
    how: str = "inner",
    join: Join = join_stored_table,
) -> DataFrame:
    """Join customer attributes onto a batch or streaming DataFrame of reviews.

    Duplicate customer rows produce duplicate reviews. Unmatched reviews are dropped by an ``inner`` join
    and get null attributes in a ``left`` join. ``join`` affects only the query plan.
    """
    return join(reviews, customers, ["customer_id"], how).select(
        *reviews.columns, *CUSTOMER_ATTRIBUTES
    )


def silver_reviews(
    reviews: DataFrame, customers: DataFrame, join: Join = join_stored_table
) -> DataFrame:
    """Filter to verified reviews and inner join their customer attributes. Does not deduplicate reviews."""
    return enrich_reviews(reviews.filter(is_verified()), customers, join=join)


def silver_totals(
    reviews: DataFrame, customers: DataFrame, **keys: Column
) -> DataFrame:
    """Aggregate verified reviews into additive ``TOTALS`` by customer and ``keys``, then join customer attributes.

    Aggregating before the join keeps high-volume customers from becoming hot keys, so no skew detection
    is needed.
    """
    grouped = reviews.filter(is_verified()).groupBy(
        "customer_id", *(key.alias(name) for name, key in keys.items())
    )
    measures = (count("*"), count("star_rating"), F.sum("star_rating"))
    return grouped.agg(
        *(measure.alias(name) for measure, name in zip(measures, TOTALS))
    ).join(customers, "customer_id")


def read_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read customers from a versioned or unversioned path, or from a catalog table given as ``table:NAME``."""
    if source.startswith("table:"):
        return spark.table(source.removeprefix("table:")).select(*CUSTOMER.names)
    return read_current(spark, source, CUSTOMER)


def bucket_customers(
    spark: SparkSession, source: str, table: str, target: str, buckets: int
) -> None:
    """Copy customers to a catalog table bucketed and sorted by customer ID, for use as ``table:NAME``.

    A stream joins every micro-batch to the full customer table. If the table is too large to broadcast,
    bucketing avoids shuffling it each time. Reviews with skewed customer IDs bypass the bucketed join.
    """
    storage.require_disjoint_paths(spark, source, target)
    prepare_table_registration(spark, table)
    customers = read_current(spark, source, CUSTOMER).repartition(
        buckets, "customer_id"
    )
    writer = customers.write.bucketBy(buckets, "customer_id").sortBy("customer_id")
    writer.saveAsTable(
        table, "parquet", "overwrite", path=storage.qualify_path(spark, target)
    )


def recovery_staging_path(silver_path: str) -> str:
    """Return the staging path for backfilling rows into a silver table written by a stream.

    Readers only see files listed in the sink's metadata log, so the stream itself must append the rows.
    """
    return f"{silver_path.rstrip('/')}_recovered"


def build_silver(
    spark: SparkSession, reviews: str, customers: str, target: str
) -> DataFrame:
    """Rebuild the full silver table from the bronze review and customer tables in one batch."""
    silver = silver_reviews(
        read_table(spark, reviews, BRONZE_REVIEW), read_customers(spark, customers)
    )
    return write_table(silver, target)
