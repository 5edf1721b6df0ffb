"""Streaming ingestion from a message topic into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, current_timestamp, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.functions.times import Clock
from review_lakehouse.layers.bronze import diagnose_messages, parse_messages
from review_lakehouse.schemas import (
    BYTES,
    LONG,
    REVIEW,
    TEXT,
    TIMESTAMP,
    TOPIC_RECORD,
    build_schema,
)
from review_lakehouse.sources.catalog import register_external_table
from review_lakehouse.sources.topics import Topic
from review_lakehouse.sources.versions import BatchLog, MergeOnReadTable
from review_lakehouse.streaming.sinks import start_append_stream, start_foreach_batch

QUARANTINED_RECORD = build_schema(*TOPIC_RECORD, reason=TEXT)
BATCHED_RECORD = build_schema(*TOPIC_RECORD, batch_no=LONG, review_timestamp=TIMESTAMP)

_DIGEST = build_schema(digest=BYTES)
_MAX_BROADCAST_DIGESTS = 500_000


def start_bronze(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    *,
    clock: Clock = None,
    drain: bool = False,
) -> StreamingQuery:
    """Stream typed, timestamped reviews into bronze. Malformed messages are kept and do not fail the query."""
    return start_append_stream(
        parse_messages(topic.stream(spark), clock), target, checkpoint, drain=drain
    )


def start_screened_bronze(
    spark: SparkSession,
    topic: Topic,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    clock: Clock = None,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Stream valid messages into bronze and quarantine invalid ones with their raw bytes and rejection reason.

    Runs two queries with complementary filters. This reads the topic twice, but gives both sinks an
    exactly-once file log, which the silver stream needs in order to read bronze without duplicates.
    """
    records = diagnose_messages(topic.stream(spark))
    is_valid = col("reason").isNull()
    return [
        start_append_stream(
            parse_messages(records.filter(is_valid), clock),
            target,
            f"{checkpoint}/bronze",
            drain=drain,
        ),
        start_append_stream(
            records.filter(~is_valid),
            quarantine,
            f"{checkpoint}/quarantine",
            drain=drain,
        ),
    ]


def start_raw(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest topic records without parsing. The target can be registered as a table or read as a folder topic."""
    return start_append_stream(topic.stream(spark), target, checkpoint, drain=drain)


def query_raw_reviews(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Register an external table over raw records and extract the review fields as strings at query time.

    Missing trailing fields are empty strings, whereas the bronze parser returns null for them.
    """
    register_external_table(spark, table, TOPIC_RECORD, location)
    fields = ", ".join(
        f"split_part(message, chr(9), {position}) AS {name}"
        for position, name in enumerate(REVIEW.names, start=1)
    )
    query = f"""
        SELECT msg_partition, msg_offset, {fields}
        FROM (SELECT *, make_valid_utf8(CAST(msg_value AS STRING)) AS message FROM IDENTIFIER(:name))
    """
    return spark.sql(query, {"name": table})


def start_deduplicated(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest records deduplicated by message value, regardless of the time between producer retries.

    Each micro-batch is deduplicated before and after its single shuffle, so a burst of identical messages
    does not cause skew. Previously seen values are tracked as SHA-256 digests in a table under the checkpoint,
    with no TTL. Every batch scans that table, so prefer fewer, larger batches. The target is a ``BatchLog``.
    """
    target_log = BatchLog(spark, target, build_schema(*TOPIC_RECORD, *_DIGEST))
    digest_table = MergeOnReadTable(
        spark, f"{checkpoint}/digests", _DIGEST, resolve=lambda df: df
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_digests = digest_table.read()
        if target_log.versions and batch_df.count() <= _MAX_BROADCAST_DIGESTS:
            seen_digests = seen_digests.join(
                broadcast(batch_df.select("digest")), "digest", "left_semi"
            )
        target_log.commit(
            batch_df.dropDuplicates(["digest"]).join(
                seen_digests, "digest", "left_anti"
            ),
            batch_id,
        )
        digest_table.commit(target_log.read([batch_id]), batch_id)

    records = topic.stream(spark).filter(col("msg_value").isNotNull())
    hashed_records = records.withColumn("digest", unhex(sha2("msg_value", 256)))
    return start_foreach_batch(
        hashed_records, deduplicate_batch, [target], checkpoint, drain=drain
    )


def start_numbered_batches(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest topic records with the ID and ingestion timestamp of their micro-batch."""
    target_log = BatchLog(spark, target, BATCHED_RECORD)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_log.commit(
            batch_df.withColumn("batch_no", lit(batch_id).cast("long")), batch_id
        )

    timestamped_records = topic.stream(spark).withColumn(
        "review_timestamp", current_timestamp()
    )
    return start_foreach_batch(
        timestamped_records, append_batch, [target], checkpoint, drain=drain
    )
