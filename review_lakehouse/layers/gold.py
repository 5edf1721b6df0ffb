"""Gold layer: aggregations over silver. Streaming jobs apply the same functions with a watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, timestamp_millis, unix_millis, when

from review_lakehouse.schemas import GOLD_KEYS, SILVER_REVIEW
from review_lakehouse.sources.tables import read_table, write_table

DELAY_SECONDS = 10


def watermark_after(max_event_time: Column, delay_seconds: int) -> Column:
    """Return a stream's watermark after it has seen ``max_event_time``, at Spark's millisecond precision."""
    return timestamp_millis(unix_millis(max_event_time) - delay_seconds * 1_000)


def average_rating_by(silver: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Compute the average rating per group, ignoring nulls.

    Averages are non-additive and cannot be re-aggregated; reports that need totals use the star schema's
    fact table instead.
    """
    return silver.groupBy(*keys).agg(avg("star_rating").alias("average_star_rating"))


def helpful_votes_by_gender(silver: DataFrame) -> DataFrame:
    """Sum helpful votes by gender and ingestion timestamp."""
    return silver.groupBy("gender", "review_timestamp").agg(
        F.sum("helpful_votes").alias("total_helpful_votes")
    )


def gold_corrections(
    gold: DataFrame, silver: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Find groups that are missing or incorrect in the streaming gold fact table due to late-arriving reviews.

    ``correction`` is ``missing`` or ``changed``. Groups newer than the watermark are excluded because the
    stream has not emitted them yet. The stream should already be caught up with silver.
    """
    streamed = gold.withColumnRenamed(
        "average_star_rating", "streamed_average"
    ).withColumn("streamed", lit(True))
    watermark = silver.agg(
        watermark_after(F.max("review_timestamp"), delay_seconds)
    ).scalar()
    is_finalized = col("review_timestamp") <= watermark
    # A single aggregation recomputes each group and matches it to its gold row, including null keys.
    comparison = (
        silver.select(*GOLD_KEYS, "star_rating")
        .unionByName(streamed, allowMissingColumns=True)
        .filter(is_finalized)
        .groupBy(*GOLD_KEYS)
        .agg(
            avg("star_rating").alias("average_star_rating"),
            F.max("streamed_average").alias("streamed_average"),
            when(F.max("streamed"), "changed").otherwise("missing").alias("correction"),
        )
    )
    averages_match = col("average_star_rating").eqNullSafe(col("streamed_average"))
    return comparison.filter((col("correction") == "missing") | ~averages_match)


def correct_gold(
    spark: SparkSession,
    gold: str,
    silver: str,
    target: str,
    table_format: str = "delta",
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Write late-data corrections for the append-only gold fact table, overwriting previous corrections."""
    streamed = spark.read.load(gold, table_format)
    return write_table(
        gold_corrections(
            streamed, read_table(spark, silver, SILVER_REVIEW), delay_seconds
        ),
        target,
    )


def backfill_gold(
    spark: SparkSession,
    silver: str,
    target: str,
    keys: Sequence[str] = GOLD_KEYS,
    table_format: str = "parquet",
) -> DataFrame:
    """Compute the full gold fact table in one batch, including groups the stream has not emitted yet."""
    averages = average_rating_by(read_table(spark, silver, SILVER_REVIEW), keys)
    return write_table(averages, target, table_format=table_format)
