"""Helpers for choosing an execution strategy based on table size and storage layout.

Sizes are optimizer estimates, which are reliable for scans and for filters and aggregates over scans.
Materialize any other DataFrame before estimating its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_MEBIBYTE = 1 << 20
_MAX_REPARTITION_INPUT_BYTES = 256 * _MEBIBYTE
# A shuffle is only worthwhile if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 3

# Tokenization is expensive enough to justify a small input size per task.
TEXT_BYTES_PER_TASK = _MEBIBYTE // 8


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_file_relation(df: DataFrame):
    """Return the ``HadoopFsRelation`` of a batch file scan with only filters and projections, or None."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_file_scan = (
        node.nodeName() == "LogicalRelation"
        and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return node.relation() if is_file_scan else None


def is_bucketed(df: DataFrame) -> bool:
    relation = get_file_relation(df)
    return relation is not None and relation.bucketSpec().isDefined()


def repartition_if_small(
    df: DataFrame, bytes_per_task: int = 2 * _MEBIBYTE
) -> DataFrame:
    """Repartition a small input before expensive per-row work if most cores would otherwise be idle.

    A small table is often a single row group, which only one task can read. A large table already has
    enough input splits, so it is returned without counting its partitions or shuffling.
    """
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    if (
        target_partitions < _MIN_PARALLELISM_GAIN
        or size_bytes > _MAX_REPARTITION_INPUT_BYTES
    ):
        return df
    nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if nonempty_partitions * _MIN_PARALLELISM_GAIN <= target_partitions
        else df
    )
