"""Deterministic sampling based on row content, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import top_k_per_group
from review_lakehouse.sources.storage import materialize


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample ``size`` rows from each group, keeping all rows of smaller groups.

    Each row gets an exponential arrival time derived from its content hash, and the earliest rows are
    selected. Duplicates share a hash, so the order statistics of ``n`` duplicates are generated directly:
    the spacing after the ``i``-th is exponential with rate ``n - i`` (Renyi, 1953). Only hashes and counts
    are shuffled; a second scan retrieves the selected rows.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (col(name), col(name).isNull())
    ]
    hashed_df = df.withColumn(
        "content", struct(key, xxhash64(lit(seed), *hash_inputs).alias("hash"))
    )

    def draw_spacing(copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("content.hash", copy_index), 11) + 1
        ) / 2**53
        return -log(uniform) / (col("count") - copy_index)

    copy_indices = sequence(lit(0), least("count", lit(size)).cast("int") - 1)
    arrival_time = aggregate(
        sequence(lit(0), "copy"), lit(0.0), lambda acc, i: acc + draw_spacing(i)
    )
    copies_df = (
        hashed_df.groupBy("content").count().withColumn("copy", explode(copy_indices))
    )
    selected_df = top_k_per_group(
        copies_df.withColumn("wait", arrival_time),
        [f"content.{key}"],
        ["wait", "content"],
        size,
    )
    sample_counts_df = materialize(
        selected_df.groupBy("content").agg(count("*").alias("wanted")), "sample"
    )

    matched_df = top_k_per_group(
        lookup_join(hashed_df, sample_counts_df, ["content"]),
        ["content"],
        df.columns,
        size,
    )
    return matched_df.filter(col("place") <= col("wanted")).select(*df.columns)
