"""Queries that build the gold aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from review_lakehouse.layers import gold
from review_lakehouse.layers.silver import silver_reviews
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import GOLD_FACT, GOLD_KEYS, GOLD_VOTES
from review_lakehouse.sources.tables import read_table
from review_lakehouse.sources.versions import VersionedTable
from review_lakehouse.streaming import refine, upserts
from review_lakehouse.streaming.replay import DeliveryReplayer


def gold_fact_review_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full gold fact table in one batch, including groups the stream has not yet finalised."""
    return gold.average_rating_by(Dataset(spark, sf_dir).silver())


GOLD_FACT_REVIEW_BACKFILL_SQL = (
    f"SELECT {sql.GOLD_COLUMNS} FROM {sql.SILVER} GROUP BY ALL"
)


def gold_fact_review_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream silver to gold and return the average ratings finalised by the ten-second watermark."""
    dataset = Dataset(spark, sf_dir)
    silver_path = dataset.store_silver()
    output_path = dataset.lake.gold("fact_review")
    checkpoint = dataset.lake.checkpoint("gold")
    refine.start_gold(
        spark, silver_path, output_path, checkpoint, table_format="parquet", drain=True
    ).awaitTermination()
    return read_table(spark, output_path, GOLD_FACT)


GOLD_FACT_REVIEW_STREAM_SQL = (
    f"SELECT {sql.GOLD_COLUMNS} FROM {sql.filter_finalised(sql.SILVER)} GROUP BY ALL"
)


def stream_late_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold fact table by replaying silver deliveries in order, dropping rows behind the watermark."""
    dataset = Dataset(spark, sf_dir)
    silver_df = silver_reviews(dataset.table("bronze_reviews"), dataset.customers())
    replayer = DeliveryReplayer(
        silver_df.select(*GOLD_KEYS, "star_rating", "delivery_no")
    )
    output_path = dataset.lake.gold("fact_review")
    checkpoint = dataset.lake.checkpoint("gold")
    replayer.feed(
        refine.start_gold(
            spark, replayer.source, output_path, checkpoint, table_format="parquet"
        )
    )
    return read_table(spark, output_path, GOLD_FACT)


_PRIOR_DELIVERIES_WINDOW = (
    "OVER (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
STREAM_LATE_DATA_SQL = f"""
    WITH marked AS (
        SELECT *, review_timestamp <= {sql.watermark(f"max(review_timestamp) {_PRIOR_DELIVERIES_WINDOW}")} AS late
        FROM {sql.SILVER})
    SELECT {sql.GOLD_COLUMNS} FROM {sql.filter_finalised("marked")} WHERE late IS NOT TRUE GROUP BY ALL"""


def gold_late_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return corrected averages for groups that are missing or incorrect in the gold stream due to late data."""
    return gold.gold_corrections(
        stream_late_data(spark, sf_dir), Dataset(spark, sf_dir).silver()
    )


_GOLD_JOIN_CONDITION = " AND ".join(
    f"whole.{key} IS NOT DISTINCT FROM streamed.{key}" for key in GOLD_KEYS
)
GOLD_LATE_CORRECTIONS_SQL = f"""
    WITH whole AS ({GOLD_FACT_REVIEW_BACKFILL_SQL}), streamed AS ({STREAM_LATE_DATA_SQL})
    SELECT whole.*, streamed.average_star_rating AS streamed_average,
        if(streamed.review_timestamp IS NULL, 'missing', 'changed') AS correction
    FROM whole LEFT JOIN streamed ON {_GOLD_JOIN_CONDITION}
    WHERE whole.review_timestamp <= (SELECT {sql.watermark("max(review_timestamp)")} FROM whole)
        AND (correction = 'missing' OR whole.average_star_rating IS DISTINCT FROM streamed_average)"""


def topic_to_gold_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the topic through all three layers into the gold fact table, using message timestamps as event time."""
    dataset = Dataset(spark, sf_dir)
    refine.start_all_layers(
        spark,
        dataset.topic(),
        dataset.path("bronze_customers"),
        dataset.lake.root,
        clock=col("msg_timestamp"),
        table_format="parquet",
        drain=True,
    )
    return read_table(spark, dataset.lake.gold("fact_review"), GOLD_FACT)


TOPIC_TO_GOLD_END_TO_END_SQL = f"""
    SELECT {sql.GOLD_COLUMNS} FROM {sql.filter_finalised(sql.build_silver_query(sql.MESSAGE_REVIEWS, "bronze_customers"))}
    GROUP BY ALL"""


def helpful_votes_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum helpful votes by gender and ingestion timestamp over all silver reviews."""
    return gold.helpful_votes_by_gender(Dataset(spark, sf_dir).silver())


_VOTE_COLUMNS = (
    "gender, review_timestamp, sum(helpful_votes)::BIGINT AS total_helpful_votes"
)
HELPFUL_VOTES_BY_GENDER_SQL = f"SELECT {_VOTE_COLUMNS} FROM {sql.SILVER} GROUP BY ALL"


def helpful_votes_by_gender_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the streaming helpful vote totals by gender and timestamp finalised by the ten-second watermark."""
    dataset = Dataset(spark, sf_dir)
    silver_path = dataset.store_silver("gender", "review_timestamp", "helpful_votes")
    output_path = dataset.lake.gold("helpful_votes")
    checkpoint = dataset.lake.checkpoint("votes")
    refine.start_gold_votes(
        spark, silver_path, output_path, checkpoint, table_format="parquet", drain=True
    ).awaitTermination()
    return read_table(spark, output_path, GOLD_VOTES)


HELPFUL_VOTES_BY_GENDER_STREAM_SQL = (
    f"SELECT {_VOTE_COLUMNS} FROM {sql.filter_finalised(sql.SILVER)} GROUP BY ALL"
)


def stream_dashboard_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert totals by year, gender and state as deliveries stream in, and return the latest version."""
    dataset = Dataset(spark, sf_dir)
    replayer = DeliveryReplayer(
        dataset.table("bronze_reviews").select(*upserts.DASHBOARD_INPUTS, "delivery_no")
    )
    customers_path = dataset.path("bronze_customers")
    output_path = dataset.lake.gold("dashboard_totals")
    checkpoint = dataset.lake.checkpoint("dashboard")
    replayer.feed(
        upserts.start_dashboard_totals(
            spark, replayer.source, customers_path, output_path, checkpoint
        )
    )
    return (
        VersionedTable(spark, output_path, upserts.DASHBOARD_TOTALS)
        .latest()
        .drop("rating_sum")
    )


STREAM_DASHBOARD_UPSERT_SQL = f"""
    SELECT year(purchase_date)::INTEGER AS purchase_year, gender, state, count(*) AS total_reviews,
        count(star_rating) AS rating_count, avg(star_rating) AS average_star_rating
    FROM {sql.SILVER} GROUP BY ALL"""
