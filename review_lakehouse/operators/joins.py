"""Skew-tolerant equi-joins between a large fact table and a dimension that may also be large."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from review_lakehouse.operators.sizing import (
    fits_in_broadcast,
    is_bucketed,
    get_file_relation,
    get_shuffle_partitions,
)
from review_lakehouse.sources.storage import materialize

# Session config: the row count at which a join key is considered hot and salted across tasks.
HOT_KEY_ROWS_SETTING = "spark.reviewLakehouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Any key beyond this limit accounts for less than 0.05% of the rows.
_MAX_HOT_KEYS = 2_000
# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_lane"
_MAX_BROADCAST_HOT_ROWS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent join key values, with helpers for salting them.

    Each fact row with a hot key gets one of ``lanes`` salt values, and the matching dimension rows are
    replicated for every salt. Salts are deterministic across task retries. The choice of hot keys
    affects only how the join is distributed, never its result.
    """

    hashes: tuple[int, ...]
    lanes: int

    @classmethod
    def find(cls, facts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. Null keys are included because outer joins preserve them."""
        hot_key_threshold = int(
            facts.sparkSession.conf.get(
                HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)
            )
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
        counts_df = (
            facts.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("hash"))
            .count()
        )
        hot_keys_df = counts_df.filter(
            col("count") >= hot_key_threshold * fraction
        ).orderBy(desc("count"))
        hashes = tuple(row.hash for row in hot_keys_df.take(_MAX_HOT_KEYS))
        return cls(hashes, lanes=_SALTS_PER_PARTITION * get_shuffle_partitions(facts))

    def join_keys(self, keys: Sequence[str]) -> list[str]:
        return [*keys, _SALT_COLUMN] if self.hashes else list(keys)

    def split(
        self, facts: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Salt the fact rows using the ``spread_by`` columns or, by default, each row's physical location."""
        if not self.hashes:
            return facts
        salt_source = xxhash64(*spread_by) if spread_by else _row_discriminator(facts)
        return facts.select(
            "*",
            when(self.is_hot(keys), pmod(salt_source, lit(self.lanes)))
            .otherwise(0)
            .alias(_SALT_COLUMN),
        )

    def replicate(self, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each dimension row once per salt value of its key."""
        if not self.hashes:
            return dimension
        max_salt = when(self.is_hot(keys), self.lanes - 1).otherwise(0)
        return dimension.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0).cast("long"), max_salt))
        )

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        _require_matching_key_types(facts, dimension, keys)
        joined_df = self.split(facts, keys, spread_by).join(
            self.replicate(dimension, keys), self.join_keys(keys), how
        )
        return joined_df.drop(_SALT_COLUMN)

    def is_hot(self, keys: Sequence[str]) -> Column:
        return xxhash64(*keys).isin(*self.hashes)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a dimension with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    Spark broadcasts a dimension within the broadcast threshold, so the facts are not shuffled.
    Otherwise both sides are shuffled and hot keys are salted, which costs one extra scan of the key
    columns. Adaptive query execution (AQE) alone is not enough: it does not split skewed partitions when
    the dimension is an aggregate or the result is grouped by the join key. Streams cannot be sampled in
    advance, so they use a plain join, whose skew AQE does handle in each micro-batch.

    If ``facts`` is expensive to compute, pass a stored table with the same hot keys as ``keys_from``, and
    columns that vary within a key as ``spread_by``. Salting on those columns preserves predicate pushdown.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if facts.isStreaming or fits_in_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    return HotKeys.find(facts if keys_from is None else keys_from, keys).join(
        facts, dimension, keys, how, spread_by
    )


def balanced_join(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup_join` that handles skew on both sides.

    For keys that are hot in ``other``, that side is salted and ``facts`` is replicated. These keys are
    known to exist in ``other``, so an inner join is correct for them regardless of ``how``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a balanced join cannot be a {how} join")
    if not (facts.isStreaming or fits_in_broadcast(other)):
        other_hot_keys = HotKeys.find(other.dropna(subset=list(keys)), keys)
        if other_hot_keys.hashes:
            is_hot = other_hot_keys.is_hot(keys)
            non_hot_df = lookup_join(
                facts.filter(~is_hot), other.filter(~is_hot), keys, how
            )
            return non_hot_df.unionByName(
                other_hot_keys.join(other.filter(is_hot), facts.filter(is_hot), keys)
            )
    return lookup_join(facts, other, keys, how)


def join_stored_table(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`balanced_join`, using the cheapest strategy for the table's storage layout.

    AQE handles skew in an inner join of two plain scans, so hot key detection is skipped. This does not
    apply if the result is then grouped by the join key; use :func:`balanced_join` in that case.

    A bucketed table is not shuffled, so one task processes all the facts for a bucket. Facts with hot
    keys are therefore joined separately to a broadcast of the few matching table rows. For a stream,
    hot keys are detected from ``keys_from``.
    """
    key_source_df = facts if keys_from is None else keys_from
    if is_bucketed(table) and not (
        key_source_df.isStreaming or fits_in_broadcast(table)
    ):
        return _skew_join_bucketed(
            facts, table, keys, how, HotKeys.find(key_source_df, keys)
        )
    aqe_enabled = facts.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    if aqe_enabled and how == "inner" and get_file_relation(table) is not None:
        return facts.join(table, list(keys))
    return balanced_join(facts, table, keys, how)


def _skew_join_bucketed(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    if not hot_keys.hashes:
        return facts.join(table, list(keys), how)
    _require_matching_key_types(facts, table, keys)
    hot_rows_df = materialize(table.filter(hot_keys.is_hot(keys)), "hot-rows")
    if hot_rows_df.count() <= _MAX_BROADCAST_HOT_ROWS:
        hot_rows_df = broadcast(hot_rows_df)
    non_hot_df = facts.filter(~hot_keys.is_hot(keys)).join(table, list(keys), how)
    return non_hot_df.unionByName(
        facts.filter(hot_keys.is_hot(keys)).join(hot_rows_df, list(keys), how)
    )


def _row_discriminator(facts: DataFrame) -> Column:
    """Return a location-based numeric expression for spreading identical rows across salts.

    For a file scan, this hashes the row's position in its file. Spark treats that as deterministic, so
    later filters can still be pushed down to the scan. Derived rows fall back to the input partition ID,
    which blocks predicate pushdown.
    """
    if (
        get_file_relation(facts) is None
        or facts._jdf.queryExecution().analyzed().metadataOutput().isEmpty()
    ):
        return spark_partition_id().cast("long")
    metadata = facts.metadataColumn("_metadata")
    field_names = facts.select(metadata).schema[0].dataType.names
    return xxhash64(
        metadata["file_name"],
        metadata["row_index" if "row_index" in field_names else "file_block_start"],
    )


def _require_matching_key_types(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> None:
    if df.select(*keys).dtypes != other.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same type on both sides, or their hashes differ"
        )
