"""Streaming jobs from bronze to silver to gold, coupled only through their table paths."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.functions.times import Clock
from review_lakehouse.layers.gold import (
    DELAY_SECONDS,
    average_rating_by,
    helpful_votes_by_gender,
)
from review_lakehouse.layers.lake import Lake
from review_lakehouse.layers.silver import (
    read_customers,
    recovery_staging_path,
    silver_reviews,
)
from review_lakehouse.operators.joins import join_stored_table
from review_lakehouse.schemas import BRONZE_REVIEW, GOLD_KEYS, SILVER_REVIEW
from review_lakehouse.sources import storage
from review_lakehouse.sources.tables import read_table, read_table_stream
from review_lakehouse.sources.topics import Topic
from review_lakehouse.streaming.ingest import start_bronze
from review_lakehouse.streaming.sinks import start_append_stream, stopping_on_failure


def start_silver(
    spark: SparkSession,
    reviews: str,
    customers: str,
    target: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    trigger_seconds: int = 0,
    history: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Stream verified reviews from bronze to silver, enriched with customer attributes.

    Customers are a snapshot taken at startup; restart the stream to pick up a newer load. Every micro-batch
    reads that table, so if it is large, bucket it, space out batches with ``trigger_seconds`` and limit their
    size with ``max_files``. Hot customer keys found in the ``history`` reviews table (by default, bronze at
    startup) bypass the bucketed join. Reviews recovered by a backfill are also appended.
    """
    bronze_stream = read_table_stream(spark, reviews, BRONZE_REVIEW, max_files)
    history = history or (reviews if storage.matching(spark, reviews) else None)
    join_fn = partial(
        join_stored_table,
        keys_from=read_table(spark, history, BRONZE_REVIEW) if history else None,
    )
    enriched = silver_reviews(bronze_stream, read_customers(spark, customers), join_fn)

    storage.make_folder(spark, recovery_staging_path(target))
    silver_stream = enriched.unionByName(
        read_table_stream(
            spark, recovery_staging_path(target), SILVER_REVIEW, max_files
        )
    )
    return start_append_stream(
        silver_stream, target, checkpoint, drain=drain, trigger_seconds=trigger_seconds
    )


def _read_watermarked_silver(
    spark: SparkSession, source: str, delay_seconds: int
) -> DataFrame:
    return read_table_stream(spark, source, SILVER_REVIEW).withWatermark(
        "review_timestamp", f"{delay_seconds} seconds"
    )


def start_gold(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    delay_seconds: int = DELAY_SECONDS,
    keys: Sequence[str] = GOLD_KEYS,
    table_format: str = "delta",
    drain: bool = False,
) -> StreamingQuery:
    """Stream from silver and append each group's average rating to gold once, when the watermark passes it.

    The latest groups remain in checkpointed state until later reviews arrive, and reviews behind the watermark
    are dropped. ``keys`` must include ``review_timestamp``. Use ``parquet`` if Delta is not
    installed; there is no automatic fallback.
    """
    averages = average_rating_by(
        _read_watermarked_silver(spark, source, delay_seconds), keys
    )
    return start_append_stream(
        averages, target, checkpoint, drain=drain, table_format=table_format
    )


def start_gold_votes(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    delay_seconds: int = DELAY_SECONDS,
    table_format: str = "delta",
    drain: bool = False,
) -> StreamingQuery:
    """Stream from silver and append the final helpful vote total per gender and ingestion timestamp to gold."""
    totals = helpful_votes_by_gender(
        _read_watermarked_silver(spark, source, delay_seconds)
    )
    return start_append_stream(
        totals, target, checkpoint, drain=drain, table_format=table_format
    )


def start_all_layers(
    spark: SparkSession,
    topic: Topic,
    customers: str,
    root: str,
    *,
    clock: Clock = None,
    silver_max_files: int | None = None,
    silver_trigger_seconds: int = 0,
    history: str | None = None,
    delay_seconds: int = DELAY_SECONDS,
    table_format: str = "delta",
    drain: bool = False,
) -> list[StreamingQuery]:
    """Run the three chained streams from the review topic to the gold fact table, each with its own checkpoint.

    The streams run concurrently by default. With ``drain``, each finishes before the next starts. Silver has
    the highest cost per micro-batch; see :func:`start_silver` for its file limit, trigger interval and ``history``.
    """
    lake = Lake(root)
    bronze = lake.bronze("reviews")
    silver = lake.silver("reviews")
    gold = lake.gold("fact_review")
    silver_options = {
        "max_files": silver_max_files,
        "trigger_seconds": silver_trigger_seconds,
        "history": history,
    }
    gold_options = {"delay_seconds": delay_seconds, "table_format": table_format}
    stages = (
        partial(
            start_bronze, spark, topic, bronze, lake.checkpoint("bronze"), clock=clock
        ),
        partial(
            start_silver,
            spark,
            bronze,
            customers,
            silver,
            lake.checkpoint("silver"),
            **silver_options,
        ),
        partial(
            start_gold, spark, silver, gold, lake.checkpoint("gold"), **gold_options
        ),
    )
    with stopping_on_failure() as queries:
        for start_stage in stages:
            queries.append(start_stage(drain=drain))
            if drain:
                queries[-1].awaitTermination()
    return queries
