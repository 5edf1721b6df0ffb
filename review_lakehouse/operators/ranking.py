"""Ranking and running aggregates that avoid processing an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from review_lakehouse.schemas import INT, LONG, build_schema
from review_lakehouse.sources.storage import materialize
from review_lakehouse.sources.tables import create_dataframe

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to 1,000, Spark applies the window group limit before and after the shuffle, so each
    input task shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with its maximum ``order_by`` tuple, compared in column order with nulls lowest."""
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("greatest"))
    return max_df.select(*keys, "greatest.*")


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_cols: Sequence[str]
) -> DataFrame:
    """Return a 1-based global row number as ``place``, followed by ``output_cols``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of the
    preceding partitions. The input partition ID is the last sort key, so a long run of ties can span
    partitions. The sorted rows are materialized because recomputation could change partition boundaries.
    """
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        *order_by, "origin"
    )
    position_cols = [
        spark_partition_id().alias("slice"),
        monotonically_increasing_id().alias("position"),
    ]
    indexed_df = materialize(sorted_df.select(*output_cols, *position_cols), "sorted")

    partition_stats = sorted(
        indexed_df.groupBy("slice").agg(F.min("position"), count("*")).collect()
    )
    start_rows = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [
        (part_id, start_row - min_id)
        for (part_id, min_id, _), start_row in zip(partition_stats, start_rows)
    ]
    offsets_df = create_dataframe(
        df.sparkSession, offsets, build_schema(slice=INT, shift=LONG)
    )

    # The offsets are safe to broadcast: there is only one row per shuffle partition.
    joined_df = indexed_df.join(broadcast(offsets_df), "slice")
    return joined_df.select(
        (col("position") + col("shift")).alias("place"), *output_cols
    )


def add_preceding_aggregate(
    df: DataFrame,
    aggregate: Literal["max", "sum"],
    value_col: str,
    keys: Sequence[str],
    position_col: str,
    block_bits: int = 14,
    levels: int = 1,
) -> DataFrame:
    """Add ``earlier``, the max or sum of ``value_col`` over the group's preceding rows (null for the first).

    Positions must be integers that are unique within a group. Each group is split into blocks of
    ``2 ** block_bits`` positions. The window runs on each block independently, and its result is combined
    with the aggregate of the preceding blocks. Sparse positions produce nearly as many blocks as rows,
    so additional ``levels`` apply the same approach recursively to the block totals.
    """
    agg_func = {"max": F.max, "sum": F.sum}[aggregate]
    bounds = (Window.unboundedPreceding, -1)
    # Wrap the keys in a struct to make the join null-safe.
    blocks_df = df.withColumns(
        {"_group": struct(*keys), "_block": shiftright(position_col, block_bits)}
    )
    totals_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(agg_func(value_col))
        .toDF("group", "block", "total")
    )
    if levels > 1:
        totals_df = materialize(totals_df, "block-totals")
        totals_df = add_preceding_aggregate(
            totals_df, aggregate, "total", ["group"], "block", block_bits, levels - 1
        )
    else:
        prior_blocks_window = (
            Window.partitionBy("group").orderBy("block").rowsBetween(*bounds)
        )
        totals_df = totals_df.withColumn(
            "earlier", agg_func("total").over(prior_blocks_window)
        )
    prefixes_df = totals_df.drop("total").toDF("_group", "_block", "_carried")
    prefix = col("_carried")
    in_block = agg_func(value_col).over(
        Window.partitionBy("_group", "_block")
        .orderBy(position_col)
        .rowsBetween(*bounds)
    )
    running_agg = (
        greatest(prefix, in_block)
        if aggregate == "max"
        else coalesce(prefix + in_block, prefix, in_block)
    )
    return blocks_df.join(prefixes_df, ["_group", "_block"]).select(
        *df.columns, running_agg.alias("earlier")
    )
