"""Queries that publish to, inspect or ingest the review topic. They use file-backed topics, never a broker."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from review_lakehouse.analytics.quality import audit_partitions
from review_lakehouse.functions.fields import utf8_text
from review_lakehouse.jobs.outbound import publish_reviews, publish_rows
from review_lakehouse.layers.bronze import parse_messages
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import BRONZE_REVIEW, REVIEW, TOPIC_RECORD
from review_lakehouse.sources.tables import read_table
from review_lakehouse.sources.topics import (
    DEFAULT_BATCH_RECORDS,
    FolderTopic,
    list_records,
)
from review_lakehouse.sources.versions import BatchLog
from review_lakehouse.streaming import ingest, monitors
from review_lakehouse.streaming.replay import build_backlog_replayer
from review_lakehouse.streaming.sinks import await_all

_BACKLOG_BATCHES = 10


def inspect_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every record in the review topic with its partition, offset and decoded key and value."""
    return list_records(spark, Dataset(spark, sf_dir).topic())


INSPECT_TOPIC_SQL = f"""
    SELECT topic, msg_partition, msg_offset, decode(msg_key) AS key_text, decode(msg_value) AS value_text
    FROM {sql.MESSAGES}"""


def topic_partition_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report size, offset gaps, null values and out-of-order records for each topic partition."""
    return audit_partitions(Dataset(spark, sf_dir).table("review_messages"))


TOPIC_PARTITION_AUDIT_SQL = """
    SELECT topic, msg_partition, count(*) AS record_count,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
        count(*) - count(msg_value) AS null_values,
        ifnull(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) FILTER (msg_timestamp < latest_so_far) AS out_of_order
    FROM (
        SELECT *, max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS latest_so_far
        FROM review_messages)
    GROUP BY 1, 2"""


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    return list_records(spark, topic).withColumnsRenamed(
        {"key_text": "msg_key", "value_text": "msg_value"}
    )


def publish_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish bronze reviews as unkeyed, tab-separated messages and read them back from the topic."""
    dataset = Dataset(spark, sf_dir)
    topic = FolderTopic(dataset.lake.exchange("topic"))
    publish_reviews(spark, dataset.path("bronze_reviews"), topic)
    return _read_published_messages(spark, topic).select(
        "topic", "msg_key", "msg_value"
    )


PUBLISH_MESSAGES_SQL = f"""
    SELECT 'reviews' AS topic, NULL::VARCHAR AS msg_key, {sql.REVIEW_LINE} AS msg_value FROM bronze_reviews"""


def publish_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish review IDs keyed by rating parity and return each message with its assigned partition."""
    dataset = Dataset(spark, sf_dir)
    topic = FolderTopic(dataset.lake.exchange("topic"))
    parity_expr = "if(star_rating % 2 = 0, 'new even', 'new odd')"
    publish_rows(
        spark, dataset.path("bronze_reviews"), topic, value="review_id", key=parity_expr
    )
    return _read_published_messages(spark, topic).select(
        "msg_key", "msg_value", "msg_partition"
    )


KEYED_MESSAGES_SQL = """
    SELECT CASE WHEN star_rating % 2 = 0 THEN 'new even' ELSE 'new odd' END AS msg_key, review_id AS msg_value
    FROM bronze_reviews"""


def bronze_reviews_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the topic into bronze reviews in one batch, using each message's producer timestamp."""
    return parse_messages(
        Dataset(spark, sf_dir).topic().read(spark), clock=col("msg_timestamp")
    )


BRONZE_REVIEWS_BATCH_SQL = f"SELECT * FROM {sql.MESSAGE_REVIEWS}"


def bronze_reviews_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the entire topic into the bronze table with ingestion timestamps and return the table."""
    dataset = Dataset(spark, sf_dir)
    target = dataset.lake.bronze("reviews")
    ingest.start_bronze(
        spark, dataset.topic(), target, dataset.lake.checkpoint("bronze"), drain=True
    ).awaitTermination()
    return read_table(spark, target, BRONZE_REVIEW)


PARSED_MESSAGES_SQL = f"SELECT {sql.REVIEW_COLUMNS} FROM {sql.MESSAGE_REVIEWS}"


def raw_topic_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw records into an external table and split them into string review fields at query time."""
    dataset = Dataset(spark, sf_dir, declares=True)
    target = dataset.lake.bronze("raw_reviews")
    ingest.start_raw(
        spark, dataset.topic(), target, dataset.lake.checkpoint("raw"), drain=True
    ).awaitTermination()
    return ingest.query_raw_reviews(spark, "landed_review_records", target)


_RAW_FIELDS = ", ".join(
    f"CASE WHEN msg_value IS NOT NULL THEN ifnull(fields[{position}], '') END AS {name}"
    for position, name in enumerate(REVIEW.names, start=1)
)
RAW_TOPIC_TABLE_SQL = (
    f"SELECT msg_partition, msg_offset, {_RAW_FIELDS} FROM {sql.MESSAGES}"
)


def topic_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream valid messages into bronze and return each quarantined message's partition, offset and reason."""
    dataset = Dataset(spark, sf_dir)
    bronze_path = dataset.lake.bronze("reviews")
    quarantine_path = dataset.lake.bronze("quarantine")
    checkpoint = dataset.lake.checkpoint("screened")
    await_all(
        ingest.start_screened_bronze(
            spark, dataset.topic(), bronze_path, quarantine_path, checkpoint, drain=True
        )
    )
    return read_table(spark, quarantine_path, ingest.QUARANTINED_RECORD).select(
        "msg_partition", "msg_offset", "reason"
    )


_BAD_INTEGER = " OR ".join(
    f"({field} <> '' AND {sql.whole_number(field)} IS NULL)"
    for field in ("fields[8]", "fields[9]", "fields[10]")
)
TOPIC_QUARANTINE_SQL = f"""
    SELECT msg_partition, msg_offset,
        CASE WHEN msg_value IS NULL THEN 'null_value' WHEN len(fields) <> 15 THEN 'field_count'
            WHEN {_BAD_INTEGER} THEN 'bad_integer'
            WHEN fields[15] <> '' AND {sql.calendar_date("fields[15]")} IS NULL THEN 'bad_date' END AS reason
    FROM {sql.MESSAGES} WHERE reason IS NOT NULL"""


def stream_drop_repeated_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the topic's messages, returning each with the partition and offset of one occurrence."""
    dataset = Dataset(spark, sf_dir)
    target = dataset.lake.bronze("distinct_messages")
    checkpoint = dataset.lake.checkpoint("distinct")
    ingest.start_deduplicated(
        spark, dataset.topic(), target, checkpoint, drain=True
    ).awaitTermination()
    deduplicated_df = BatchLog(spark, target, TOPIC_RECORD).read()
    return deduplicated_df.select(
        utf8_text("msg_value").alias("value_text"), "msg_partition", "msg_offset"
    )


DISTINCT_MESSAGES_SQL = f"""
    SELECT decode(msg_value) AS value_text FROM {sql.MESSAGES} WHERE msg_value IS NOT NULL GROUP BY msg_value"""


def stream_rate_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the backlog with a rate limit and return each record's batch number and timestamp.

    The limit per micro-batch is a tenth of the backlog or 1,000 records, whichever is larger.
    """
    dataset = Dataset(spark, sf_dir)
    backlog_df = dataset.topic().read(spark)
    max_records = max(
        DEFAULT_BATCH_RECORDS, math.ceil(backlog_df.count() / _BACKLOG_BATCHES)
    )
    replayer = build_backlog_replayer(backlog_df, max_records)
    target = dataset.lake.bronze("batched_records")
    checkpoint = dataset.lake.checkpoint("batched")
    replayer.feed(
        ingest.start_numbered_batches(
            spark, FolderTopic(replayer.source), target, checkpoint
        )
    )
    ingested_df = BatchLog(spark, target, ingest.BATCHED_RECORD).read()
    return ingested_df.select(
        "msg_partition", "msg_offset", "batch_no", "review_timestamp"
    )


RECORD_POSITIONS_SQL = f"SELECT msg_partition, msg_offset FROM {sql.MESSAGES}"


def stream_topic_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records, malformed messages and bytes per finalized 10-minute window, sliding every 5 minutes."""
    dataset = Dataset(spark, sf_dir)
    target = dataset.lake.gold("topic_windows")
    checkpoint = dataset.lake.checkpoint("windows")
    monitors.start_topic_monitor(
        spark, dataset.topic(), target, checkpoint, drain=True
    ).awaitTermination()
    return read_table(spark, target, monitors.TOPIC_WINDOW)


STREAM_TOPIC_WINDOWS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS record_count,
        count(*) FILTER (len(fields) IS DISTINCT FROM 15) AS malformed_count,
        ifnull(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, msg_timestamp) - to_minutes(unnest([0, 5])) AS window_start
        FROM {sql.MESSAGES})
    GROUP BY window_start
    HAVING window_end <= (SELECT {sql.watermark("max(msg_timestamp)")} FROM {sql.MESSAGES})"""
