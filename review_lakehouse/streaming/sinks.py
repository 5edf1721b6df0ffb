"""Helpers for starting streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from review_lakehouse.session import default_settings, is_single_machine
from review_lakehouse.sources import storage

# Store state off-heap in RocksDB, with changelog checkpointing so each micro-batch uploads only its changes.
# Row count tracking is disabled because it adds a read before every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system a plain rename is atomic, and the default manager spawns several processes per rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_append_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    *,
    drain: bool,
    table_format: str = "parquet",
    trigger_seconds: int = 0,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. Fails if the format's connector is not installed.

    Unless ``drain`` is set, micro-batches start at least ``trigger_seconds`` apart.
    """
    writer = (
        df.writeStream.outputMode("append").format(table_format).option("path", target)
    )
    return _start_query(
        df,
        writer.trigger(processingTime=f"{trigger_seconds} seconds"),
        checkpoint,
        drain,
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    targets: Sequence[str],
    checkpoint: str,
    *,
    drain: bool,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a crash.

    The tables in ``targets`` detect replays by batch ID. A new checkpoint restarts IDs at zero, and its
    batches would be mistaken for replays, so a table written under a different checkpoint is rejected.
    """
    _bind_checkpoint_to_targets(df.sparkSession, checkpoint, targets)
    return _start_query(
        df, df.writeStream.foreachBatch(process_batch), checkpoint, drain
    )


@contextmanager
def stopping_on_failure() -> Iterator[list[StreamingQuery]]:
    """Yield a list for collecting related queries, and stop all of them if the block raises."""
    queries = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _bind_checkpoint_to_targets(
    spark: SparkSession, checkpoint: str, targets: Sequence[str]
) -> None:
    """Write an empty marker file, named after the stream ID, to the checkpoint and each target table."""
    markers = storage.matching(spark, f"{checkpoint}/_stream-*")
    marker_name = (
        markers[0].rpartition("/")[2] if markers else f"_stream-{uuid.uuid4().hex}"
    )
    for target in targets:
        if not storage.exists(spark, f"{target}/{marker_name}") and storage.matching(
            spark, f"{target}/*"
        ):
            raise ValueError(
                f"{target} was not written under the checkpoint {checkpoint}; choose a new target too"
            )
    for folder in (checkpoint, *targets):
        storage.touch(spark, f"{folder}/{marker_name}")


def _start_query(
    df: DataFrame, writer: DataStreamWriter, checkpoint: str, drain: bool
) -> StreamingQuery:
    if drain:
        writer = writer.trigger(availableNow=True)
    # A query copies the session's settings when it starts.
    with default_settings(
        df.sparkSession, _get_stream_settings(df.sparkSession, checkpoint)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def _get_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(STATE_SETTINGS)
    if storage.qualify_path(spark, checkpoint).startswith("file:"):
        settings |= MOUNTED_CHECKPOINT_SETTINGS
    if is_single_machine(spark):
        # State partitions are never coalesced, and Spark's default would open 200 state stores per batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
