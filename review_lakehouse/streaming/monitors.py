"""Streaming jobs that monitor input volume, malformed messages and late data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.functions.fields import field_count, utf8_text
from review_lakehouse.layers.gold import DELAY_SECONDS, watermark_after
from review_lakehouse.schemas import (
    DELIVERED_REVIEW,
    INT,
    LONG,
    REVIEW,
    TIMESTAMP,
    build_schema,
)
from review_lakehouse.sources.storage import release_materialized, materialize
from review_lakehouse.sources.tables import read_table_stream
from review_lakehouse.sources.topics import Topic
from review_lakehouse.sources.versions import BatchLog
from review_lakehouse.streaming.sinks import start_append_stream, start_foreach_batch

TOPIC_WINDOW = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    record_count=LONG,
    malformed_count=LONG,
    value_bytes=LONG,
)

LATENESS = build_schema(
    delivery_no=INT,
    row_count=LONG,
    watermark_time=TIMESTAMP,
    late_rows=LONG,
    oldest_late_stamp=TIMESTAMP,
    next_watermark_time=TIMESTAMP,
)


def start_topic_monitor(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    *,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    delay_seconds: int = DELAY_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Append the topic's volume and malformed message count for each sliding window once it closes."""
    message_metrics = topic.stream(spark).select(
        "msg_timestamp",
        (~field_count(utf8_text("msg_value")).eqNullSafe(len(REVIEW))).alias(
            "malformed"
        ),
        coalesce(octet_length("msg_value"), lit(0)).alias("bytes"),
    )
    window_metrics = (
        message_metrics.withWatermark("msg_timestamp", f"{delay_seconds} seconds")
        .groupBy(F.window("msg_timestamp", window, slide))
        .agg(
            count("*").alias("record_count"),
            count_if("malformed").alias("malformed_count"),
            F.sum("bytes").alias("value_bytes"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return start_append_stream(
        window_metrics.select(*TOPIC_WINDOW.names), target, checkpoint, drain=drain
    )


def start_lateness_audit(
    spark: SparkSession,
    reviews: str,
    target: str,
    late_rows: str,
    checkpoint: str,
    *,
    delay_seconds: int = DELAY_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Count the reviews that a watermark would drop in each delivery, and write them to ``late_rows`` for replay.

    Spark drops late rows without exposing them, so this job applies the same watermark rule explicitly:
    each delivery's watermark comes from the maximum timestamp of earlier deliveries, even when one micro-batch
    contains several. A null ``delivery_no`` defaults to the batch ID. Each audit row also stores the next
    watermark, so the watermark persists across restarts.
    """
    audit_log = BatchLog(spark, target, LATENESS)
    late_rows_log = BatchLog(spark, late_rows, DELIVERED_REVIEW)
    event_time = col("review_timestamp")
    is_late = event_time <= col("watermark_time")

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.fillna({"delivery_no": batch_id})
        watermarks = materialize(
            _compute_watermarks(df, _read_stored_watermark(audit_log), delay_seconds),
            "watermarks",
        )
        df = df.join(watermarks, "delivery_no")
        late_rows_log.commit(df.filter(is_late), batch_id)
        metrics = df.groupBy(*watermarks.columns).agg(
            count("*").alias("row_count"),
            count_if(is_late).alias("late_rows"),
            F.min(when(is_late, event_time)).alias("oldest_late_stamp"),
        )
        audit_log.commit(metrics, batch_id)
        release_materialized(watermarks)

    deliveries = read_table_stream(spark, reviews, DELIVERED_REVIEW)
    return start_foreach_batch(
        deliveries, audit_batch, [target, late_rows], checkpoint, drain=drain
    )


def _compute_watermarks(
    df: DataFrame, stored_micros: int | None, delay_seconds: int
) -> DataFrame:
    """Compute the watermark before and after each delivery. The unpartitioned window has one row per delivery."""
    stored_watermark = timestamp_micros(lit(stored_micros).cast("long"))

    def running_watermark(frame_end: int) -> Column:
        window_spec = Window.orderBy("delivery_no").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return greatest(
            stored_watermark,
            watermark_after(F.max("latest").over(window_spec), delay_seconds),
        )

    max_timestamps = df.groupBy("delivery_no").agg(
        F.max("review_timestamp").alias("latest")
    )
    return max_timestamps.withColumns(
        {
            "watermark_time": running_watermark(-1),
            "next_watermark_time": running_watermark(0),
        }
    ).drop("latest")


def _read_stored_watermark(audit_log: BatchLog) -> int | None:
    """Return the watermark after the last non-empty micro-batch, in epoch microseconds."""
    for version in reversed(audit_log.versions):
        micros = (
            audit_log.read([version])
            .agg(F.max(unix_micros("next_watermark_time")))
            .first()[0]
        )
        if micros is not None:
            return micros
    return None
