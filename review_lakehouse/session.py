"""SparkSession setup. The library runs on any session; these settings are recommended defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every customer partition fits this limit, to avoid sorting the review text.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "review-lakehouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the deployment config override the recommended defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for name, value in _filter_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    applied_settings = _filter_unset_settings(spark, settings)
    for name, value in applied_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
