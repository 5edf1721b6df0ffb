"""Queries that build and maintain the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.jobs.upkeep import append_recovered_reviews, compact_silver
from review_lakehouse.layers.silver import enrich_reviews
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import SILVER_REVIEW
from review_lakehouse.sources.tables import read_table, write_table
from review_lakehouse.streaming.refine import start_silver
from review_lakehouse.streaming.replay import DeliveryReplayer
from review_lakehouse.streaming.upserts import (
    CURRENT_REVIEW,
    CurrentReviews,
    start_current_reviews,
)

RELOADED_YEAR = 2023
LAST_DELIVERY_BEFORE_RELOAD = 4


def enrich_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join all reviews, verified or not, to their customer attributes."""
    dataset = Dataset(spark, sf_dir)
    return enrich_reviews(dataset.reviews(), dataset.customers())


ENRICH_INNER_SQL = f"SELECT {sql.SILVER_COLUMNS} FROM bronze_reviews JOIN bronze_customers USING (customer_id)"


def enrich_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join all reviews to their customer attributes, which are null for unmatched reviews."""
    dataset = Dataset(spark, sf_dir)
    return enrich_reviews(dataset.reviews(), dataset.customers(), "left")


ENRICH_LEFT_SQL = f"""
    SELECT {sql.SILVER_COLUMNS} FROM bronze_reviews LEFT JOIN bronze_customers USING (customer_id)"""


def silver_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silver layer (verified reviews from known customers) in one batch."""
    return Dataset(spark, sf_dir).silver()


SILVER_REVIEWS_SQL = f"SELECT {sql.SILVER_COLUMNS} FROM {sql.SILVER}"


def silver_reviews_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the silver stream over all bronze reviews and return the resulting table."""
    dataset = Dataset(spark, sf_dir)
    reviews_path = dataset.path("bronze_reviews")
    customers_path = dataset.path("bronze_customers")
    target = dataset.lake.silver("reviews")
    start_silver(
        spark,
        reviews_path,
        customers_path,
        target,
        dataset.lake.checkpoint("silver"),
        drain=True,
    ).awaitTermination()
    return read_table(spark, target, SILVER_REVIEW)


SILVER_REVIEWS_STREAM_SQL = SILVER_REVIEWS_SQL


def stream_checkpoint_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream into silver through delivery 4, reload the customers, then resume from the checkpoint.

    A third run with no new input leaves the table unchanged.
    """
    dataset = Dataset(spark, sf_dir)
    replayer = DeliveryReplayer(dataset.table("bronze_reviews"))
    customers_path = dataset.lake.bronze("customers")
    target = dataset.lake.silver("reviews")

    def run_stream() -> None:
        checkpoint = dataset.lake.checkpoint("silver")
        start_silver(
            spark, replayer.source, customers_path, target, checkpoint, drain=True
        ).awaitTermination()

    write_table(dataset.customers(), customers_path)
    replayer.release(
        delivery_no
        for delivery_no in replayer.waiting
        if delivery_no <= LAST_DELIVERY_BEFORE_RELOAD
    )
    run_stream()
    write_table(dataset.exported_customers(), customers_path)
    replayer.release(replayer.waiting)
    run_stream()
    run_stream()
    return read_table(spark, target, SILVER_REVIEW)


_PRE_RELOAD_REVIEWS = (
    f"(FROM bronze_reviews WHERE delivery_no <= {LAST_DELIVERY_BEFORE_RELOAD})"
)
_POST_RELOAD_REVIEWS = (
    f"(FROM bronze_reviews WHERE delivery_no > {LAST_DELIVERY_BEFORE_RELOAD})"
)
STREAM_CHECKPOINT_RESUME_SQL = f"""
    SELECT {sql.SILVER_COLUMNS} FROM {sql.build_silver_query(_PRE_RELOAD_REVIEWS, "bronze_customers")}
    UNION ALL
    SELECT {sql.SILVER_COLUMNS} FROM {sql.build_silver_query(_POST_RELOAD_REVIEWS, sql.EXPORTED_CUSTOMERS)}"""


def silver_late_customer_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver for late-arriving customers in the newer export and return the appended reviews."""
    dataset = Dataset(spark, sf_dir)
    return append_recovered_reviews(
        dataset.reviews(),
        dataset.customers(),
        dataset.exported_customers(),
        dataset.store_silver(),
    )


_UNMATCHED_REVIEWS = (
    "(FROM bronze_reviews ANTI JOIN bronze_customers USING (customer_id))"
)
SILVER_LATE_CUSTOMER_BACKFILL_SQL = f"""
    SELECT {sql.SILVER_COLUMNS} FROM {sql.build_silver_query(_UNMATCHED_REVIEWS, sql.EXPORTED_CUSTOMERS)}"""


def silver_compact_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact silver into partitions by purchase year, then overwrite the 2023 partition."""
    dataset = Dataset(spark, sf_dir)
    source = dataset.store_silver()
    target = dataset.lake.silver("reviews_by_year")
    compact_silver(spark, source, target)
    return compact_silver(spark, source, target, year=RELOADED_YEAR)


SILVER_COMPACT_BY_YEAR_SQL = f"""
    SELECT {sql.SILVER_COLUMNS}, year(purchase_date)::INTEGER AS purchase_year FROM {sql.SILVER}"""


def stream_current_reviews_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries one at a time and return the latest version of each review."""
    dataset = Dataset(spark, sf_dir)
    replayer = DeliveryReplayer(
        dataset.table("bronze_reviews").select(*CURRENT_REVIEW.names, "delivery_no")
    )
    target = dataset.lake.silver("current_reviews")
    checkpoint = dataset.lake.checkpoint("current")
    replayer.feed(start_current_reviews(spark, replayer.source, target, checkpoint))
    return CurrentReviews(spark, target).read()


_VERSION_ORDER_COLUMNS = (
    "review_timestamp, total_votes, helpful_votes, star_rating, customer_id, product_id"
)
STREAM_CURRENT_REVIEWS_UPSERT_SQL = f"""
    SELECT review_id, customer_id, product_id, star_rating, helpful_votes, total_votes, review_timestamp
    FROM {sql.greatest("bronze_reviews", "review_id", _VERSION_ORDER_COLUMNS)} WHERE review_id <> ''"""
