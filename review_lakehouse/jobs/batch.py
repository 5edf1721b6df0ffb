"""End-to-end batch pipeline across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics.reports import dashboard
from review_lakehouse.functions.times import Clock
from review_lakehouse.layers.bronze import load_customers, load_reviews
from review_lakehouse.layers.lake import Lake
from review_lakehouse.layers.silver import build_silver
from review_lakehouse.sources.tables import write_table


def run_batch(
    spark: SparkSession,
    review_export: str,
    customer_export: str,
    root: str,
    clock: Clock = None,
) -> DataFrame:
    """Build bronze, silver and the dashboard from the review and customer TSV exports, overwriting each table.

    The review tables are named ``reviews_static`` to keep them separate from the streaming tables.
    """
    lake = Lake(root)
    reviews_path = lake.bronze("reviews_static")
    customers_path = lake.bronze("customers")
    load_reviews(spark, review_export, reviews_path, clock)
    load_customers(spark, customer_export, customers_path)
    silver = build_silver(
        spark, reviews_path, customers_path, lake.silver("reviews_static")
    )
    return write_table(dashboard(silver), lake.gold("dashboard"))
