"""Message topics backed by a Kafka cluster or a folder of Parquet files.

Both return rows with the :data:`~review_lakehouse.schemas.TOPIC_RECORD` schema, so jobs work with either.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from review_lakehouse.functions.fields import utf8_text
from review_lakehouse.schemas import TOPIC_RECORD
from review_lakehouse.sources import storage
from review_lakehouse.sources.tables import read_table, read_table_stream

REVIEW_TOPIC = "reviews"
DEFAULT_BATCH_RECORDS = 1_000

_RECORDS_PER_TASK = 500_000
_SCRAM_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"
_TIMESTAMP_TYPE_CREATE_TIME = 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    If a username is set, the connection uses TLS and SCRAM-SHA-512 authentication. ``max_records`` limits
    the micro-batch size.
    """

    brokers: str
    name: str = REVIEW_TOPIC
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    max_records: int | None = DEFAULT_BATCH_RECORDS
    connector: str = "kafka"

    def __post_init__(self) -> None:
        if (self.username is None) != (self.password is None):
            raise ValueError("a Kafka login needs both a username and a password")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **settings
    ) -> "KafkaTopic":
        """Build an instance from ``KAFKA_BROKERS`` and, if set, ``KAFKA_USERNAME`` and ``KAFKA_PASSWORD``."""
        if "KAFKA_BROKERS" not in environment:
            raise ValueError("set KAFKA_BROKERS to the brokers' addresses")
        return cls(
            environment["KAFKA_BROKERS"],
            username=environment.get("KAFKA_USERNAME"),
            password=environment.get("KAFKA_PASSWORD"),
            **settings,
        )

    def connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.brokers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "SCRAM-SHA-512"
            options["kafka.sasl.jaas.config"] = (
                f"{_SCRAM_LOGIN_MODULE} required {credentials};"
            )
        return options

    def read_options(self, streaming: bool) -> dict[str, str]:
        options = {
            **self.connection_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        # Without this limit, a single task reads an entire Kafka partition regardless of its size.
        options["maxRecordsPerPartition"] = str(_RECORDS_PER_TASK)
        if streaming and self.max_records is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_records)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records from the earliest to the latest offsets as a batch."""
        return _from_kafka_columns(
            spark.read.load(format=self.connector, **self.read_options(streaming=False))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read records as a stream, starting from the earliest offsets."""
        return _from_kafka_columns(
            spark.readStream.load(
                format=self.connector, **self.read_options(streaming=True)
            )
        )

    def publish(self, df: DataFrame, value: Column, key: Column | None = None) -> None:
        """Publish one message per row. Delivery is at-least-once, so task retries can produce duplicates."""
        _serialize_messages(df, value, key).write.save(
            format=self.connector,
            mode="append",
            topic=self.name,
            **self.connection_options(),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archiving and for running without a broker.

    Multiple topics can share a folder. ``max_files`` limits the micro-batch size.
    """

    path: str
    name: str = REVIEW_TOPIC
    partitions: int = 6
    max_files: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch."""
        return read_table(spark, self.path, TOPIC_RECORD).filter(
            col("topic") == self.name
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read records as a stream, oldest files first."""
        return read_table_stream(spark, self.path, TOPIC_RECORD, self.max_files).filter(
            col("topic") == self.name
        )

    def publish(self, df: DataFrame, value: Column, key: Column | None = None) -> None:
        """Append one record per row without a shuffle. Concurrent publishers are not supported.

        Keyed messages are hash-partitioned, and unkeyed messages are assigned round-robin. Offsets are
        unique and greater than all existing offsets, but not contiguous.
        """
        offset = monotonically_increasing_id() + self._next_offset(df.sparkSession)
        partition_key = when(col("key").isNull(), col("msg_offset")).otherwise(
            xxhash64("key")
        )
        records_df = _serialize_messages(df, value, key).withColumn(
            "msg_offset", offset
        )
        records_df.select(
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            lit(self.name).alias("topic"),
            pmod(partition_key, lit(self.partitions)).alias("msg_partition"),
            "msg_offset",
            current_timestamp().alias("msg_timestamp"),
            lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("timestamp_type"),
        ).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not storage.exists(spark, self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]
        )


Topic = KafkaTopic | FolderTopic


def _from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``TOPIC_RECORD`` schema."""
    return kafka_df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
    )


def list_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """List every record in a topic with its partition, offset and UTF-8 decoded key and value."""
    return topic.read(spark).select(
        "topic",
        "msg_partition",
        "msg_offset",
        utf8_text("msg_key").alias("key_text"),
        utf8_text("msg_value").alias("value_text"),
    )


def _serialize_messages(df: DataFrame, value: Column, key: Column | None) -> DataFrame:
    columns = {"key": lit(None) if key is None else key, "value": value}
    return df.select(
        *(
            column.cast("string").cast("binary").alias(name)
            for name, column in columns.items()
        )
    )


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
