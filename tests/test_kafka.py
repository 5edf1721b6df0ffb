"""Tests for KafkaTopic using a fake connector. The broker address and credentials are dummy values."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from review_lakehouse.schemas import TOPIC_RECORD
from review_lakehouse.sources.topics import KafkaTopic, list_records
from review_lakehouse.streaming.ingest import start_raw

ENVIRONMENT = {
    "KAFKA_BROKERS": "broker.invalid:9096",
    "KAFKA_USERNAME": "user",
    "KAFKA_PASSWORD": 'pa"ss\\',
}
TOPIC = KafkaTopic.from_environment(ENVIRONMENT, connector="kafka_stand_in")
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9096",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "SCRAM-SHA-512",
    "kafka.sasl.jaas.config": (
        'org.apache.kafka.common.security.scram.ScramLoginModule required username="user" password="pa\\"ss\\\\";'
    ),
}
SUBSCRIPTION_OPTIONS = CONNECTION_OPTIONS | {
    "subscribe": "reviews",
    "startingoffsets": "earliest",
    "maxrecordsperpartition": "500000",
}


@pytest.fixture
def connected(spark, tmp_path):
    """Return a session with a fake connector that echoes its read options as one message and writes to ``sent.json``."""
    sent_path = str(tmp_path / "sent.json")

    class OptionsEchoReader(DataSourceReader):
        def __init__(self, options):
            self.record = (
                None,
                json.dumps(options).encode(),
                options["subscribe"],
                3,
                2**32,
                None,
                0,
            )

        def read(self, partition):
            yield self.record

    class OptionsEchoStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.record = OptionsEchoReader(options).record

        def initialOffset(self):
            return {"position": 0}

        def read(self, start):
            return iter([self.record][start["position"] :]), {"position": 1}

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            messages = [
                [row.key and row.key.decode(), row.value.decode()] for row in rows
            ]
            Path(sent_path).write_text(
                json.dumps({"options": self.options, "messages": messages})
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return TOPIC.connector

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return OptionsEchoReader(dict(self.options))

        def simpleStreamReader(self, schema):
            return OptionsEchoStreamReader(dict(self.options))

        def writer(self, schema, overwrite):
            return RecordingWriter(dict(self.options))

    spark.dataSource.register(FakeKafkaDataSource)
    return spark


def test_batch_read_subscribes_from_earliest_offset_with_sasl_ssl(connected):
    assert TOPIC.read(connected).schema == TOPIC_RECORD
    (record,) = list_records(connected, TOPIC).collect()
    assert (
        record[:4] == ("reviews", 3, 2**32, None)
        and json.loads(record.value_text) == SUBSCRIPTION_OPTIONS
    )


def test_stream_read_sets_max_offsets_per_trigger(connected, path):
    query = start_raw(connected, TOPIC, path("raw"), path("checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (record,) = connected.read.parquet(path("raw")).collect()
    assert json.loads(record.msg_value) == SUBSCRIPTION_OPTIONS | {
        "maxoffsetspertrigger": "1000"
    }


def test_keys_and_values_are_sent_as_utf8(connected, path):
    df = connected.range(2, numPartitions=1)
    TOPIC.publish(df, col("id"), when(col("id") == 0, "clé"))
    sent = json.loads(Path(path("sent.json")).read_text())
    assert sent == {
        "options": CONNECTION_OPTIONS | {"topic": "reviews"},
        "messages": [["clé", "0"], [None, "1"]],
    }


def test_credentials_are_optional_required_together_and_hidden_from_repr():
    assert KafkaTopic("broker.invalid:9092").connection_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092"
    }
    assert "password" not in repr(TOPIC)
    with pytest.raises(ValueError, match="both"):
        KafkaTopic("broker.invalid:9092", username="user")
