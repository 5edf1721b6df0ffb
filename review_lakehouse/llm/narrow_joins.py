"""Join wide rows, such as texts and signatures, to a narrow table with a few numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize

_MAX_BROADCAST_ROWS = 1_000_000


def join_narrow(
    wide: DataFrame, narrow: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``narrow`` and broadcast it if its row count is small. Otherwise shuffle join, salting hot keys.

    Spark's automatic broadcast threshold ignores the cost a broadcast avoids, which here is shuffling the corpus.
    No broadcast is used if the session disables it with a negative ``spark.sql.autoBroadcastJoinThreshold``.
    """
    materialized = materialize(narrow, "narrow")
    broadcast_disabled = wide.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_disabled or materialized.count() > _MAX_BROADCAST_ROWS:
        return lookup_join(wide, materialized, join_keys, how)
    return wide.join(broadcast(materialized), list(join_keys), how)
