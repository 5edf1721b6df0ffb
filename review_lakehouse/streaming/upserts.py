"""Streaming upserts. No watermark is used, so results are written immediately and late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, year
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.layers.silver import TOTALS, read_customers, silver_totals
from review_lakehouse.operators.ranking import max_row_per_key
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from review_lakehouse.sources.tables import read_table_stream
from review_lakehouse.sources.versions import MergeOnReadTable, VersionedTable
from review_lakehouse.streaming.sinks import start_foreach_batch

DASHBOARD_INPUTS = ("customer_id", "verified_purchase", "purchase_date", "star_rating")
DASHBOARD_TOTALS = build_schema(
    purchase_year=INT,
    gender=TEXT,
    state=TEXT,
    total_reviews=LONG,
    rating_count=LONG,
    rating_sum=LONG,
    average_star_rating=DOUBLE,
)

CURRENT_REVIEW = build_schema(
    review_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    star_rating=INT,
    helpful_votes=INT,
    total_votes=INT,
    review_timestamp=TIMESTAMP,
)

# Defines a total order over a review's versions, so the selected version does not depend on arrival order.
_VERSION_ORDER_COLUMNS = (
    "review_timestamp",
    "total_votes",
    "helpful_votes",
    "star_rating",
    "customer_id",
    "product_id",
)


def start_dashboard_totals(
    spark: SparkSession,
    reviews: str,
    customers: str,
    target: str,
    checkpoint: str,
    *,
    keep_versions: int = 10,
    drain: bool = False,
) -> StreamingQuery:
    """Incrementally update silver totals and average rating per year, gender and state from bronze reviews.

    Each micro-batch is merged with the latest version of the small aggregate table and committed under its
    batch ID, so a replayed batch is not double-counted. Read the table with ``read_current``. Each run
    deletes the versions it wrote, except for the latest ``keep_versions``.
    """
    table = VersionedTable(spark, target, DASHBOARD_TOTALS)
    customers_df = read_customers(spark, customers)
    keys = ("purchase_year", "gender", "state")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = silver_totals(
            batch_df, customers_df, purchase_year=year("purchase_date")
        )
        partial_totals = batch_totals.select(*keys, *TOTALS).unionByName(
            table.latest().select(*keys, *TOTALS)
        )
        totals = partial_totals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in TOTALS)
        )
        table.commit(
            totals.withColumn(
                "average_star_rating", try_divide("rating_sum", "rating_count")
            ),
            batch_id,
        )
        table.expire(keep_versions)

    # Select columns on the stream, because column pruning does not cross the foreachBatch boundary.
    review_stream = read_table_stream(spark, reviews, BRONZE_REVIEW).select(
        *DASHBOARD_INPUTS
    )
    return start_foreach_batch(
        review_stream, upsert_batch, [target], checkpoint, drain=drain
    )


class CurrentReviews(MergeOnReadTable):
    """A merge-on-read table holding the latest version of each review."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CURRENT_REVIEW, resolve=_get_latest_versions)

    def upsert(self, reviews: DataFrame, batch_id: int) -> None:
        """Insert new reviews and replace older versions. Replaying the last batch is idempotent."""
        self.commit(
            _get_latest_versions(reviews.filter(all_non_empty("review_id"))), batch_id
        )


def _get_latest_versions(reviews: DataFrame) -> DataFrame:
    return max_row_per_key(reviews, ["review_id"], _VERSION_ORDER_COLUMNS).select(
        *CURRENT_REVIEW.names
    )


def start_current_reviews(
    spark: SparkSession,
    reviews: str,
    target: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert the latest version of each review from bronze, handling duplicate and late-arriving rows."""
    review_stream = read_table_stream(spark, reviews, BRONZE_REVIEW).select(
        *CURRENT_REVIEW.names
    )
    return start_foreach_batch(
        review_stream,
        CurrentReviews(spark, target).upsert,
        [target],
        checkpoint,
        drain=drain,
    )
