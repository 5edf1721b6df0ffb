"""Replay historical data through the streaming jobs, preserving the original batches and arrival order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.operators.ranking import add_global_row_number
from review_lakehouse.sources import storage
from review_lakehouse.sources.topics import DEFAULT_BATCH_RECORDS

# A delivery may be stored in a single file; small row groups let several tasks read it in parallel.
_ROW_GROUP_BYTES = 8 << 20


class DeliveryReplayer:
    """Stage rows partitioned by ``delivery_no`` and release them to a stream that reads :attr:`source`.

    All deliveries are written in one pass without a shuffle. Releasing a delivery renames its folder, so
    it becomes visible atomically on any file system suitable for streaming checkpoints.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._folder = storage.new_scratch_path(self._spark, "deliveries")
        writer = df.withColumn("delivery", col("delivery_no")).write.partitionBy(
            "delivery"
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._held)
        folders = storage.matching(self._spark, f"{self._held}/delivery=*")
        self.waiting = sorted(int(folder.rpartition("=")[2]) for folder in folders)
        self.source = f"{self._folder}/released/*"

    @property
    def _held(self) -> str:
        return f"{self._folder}/held"

    def release(self, delivery_numbers: Iterable[int]) -> None:
        for delivery_no in list(delivery_numbers):
            storage.move(
                self._spark,
                f"{self._held}/delivery={delivery_no}",
                f"{self._folder}/released/{delivery_no}",
            )
            self.waiting.remove(delivery_no)

    def feed(self, query: StreamingQuery) -> None:
        """Release pending deliveries one at a time, waiting for each to be processed, then stop the query."""
        try:
            while self.waiting:
                self.release(self.waiting[:1])
                query.processAllAvailable()
        finally:
            query.stop()


def build_backlog_replayer(
    records: DataFrame, max_records: int = DEFAULT_BATCH_RECORDS
) -> DeliveryReplayer:
    """Split one topic's archived records into replayable deliveries of at most ``max_records``, in offset order.

    A file source is rate-limited by files, not records. A broker does not need this, as it limits by offsets.
    """
    if max_records < 1:
        raise ValueError("max_records must be positive")
    numbered = add_global_row_number(
        records, ["msg_partition", "msg_offset"], records.columns
    )
    return DeliveryReplayer(
        numbered.withColumn("delivery_no", expr(f"(place - 1) div {max_records}")).drop(
            "place"
        )
    )
