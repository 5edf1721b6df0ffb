"""Upsert of one keyed table into another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def merge_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Upsert by key, taking ``value_cols`` from the incoming row if present, otherwise the existing row.

    Each side is deduplicated to its maximum row per key, comparing all non-key columns in order.
    ``change_kind`` is ``inserted``, ``retained``, ``unchanged`` or ``updated``. A single aggregation
    deduplicates and matches both sides, so there is one shuffle and no join.
    """

    def pack_into_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*df.drop(key).columns).alias(alias))

    paired_df = (
        pack_into_struct(existing_df, "old")
        .unionByName(pack_into_struct(incoming_df, "new"), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in value_cols)) for side in ("old", "new")
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "retained")
        .when(old_values.eqNullSafe(new_values), "unchanged")
        .otherwise("updated")
    )
    current_values = when(col("new").isNull(), old_values).otherwise(new_values)
    merged_df = paired_df.select(
        key, current_values.alias("current"), change_kind.alias("change_kind")
    )
    return merged_df.select(key, "current.*", "change_kind")
