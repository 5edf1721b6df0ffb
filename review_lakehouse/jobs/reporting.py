"""Read-only reports and data quality checks on the streaming output, registered as external tables."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics import quality, reports
from review_lakehouse.layers.lake import Lake
from review_lakehouse.schemas import BRONZE_REVIEW, GOLD_FACT, SILVER_REVIEW
from review_lakehouse.sources import storage
from review_lakehouse.sources.catalog import GOLD_TABLE, register_external_table
from review_lakehouse.sources.tables import write_table


def report_lake(
    spark: SparkSession, root: str, table_format: str = "delta"
) -> DataFrame:
    """Build the year, gender and state reports for a lake, along with bronze and silver totals."""
    bronze, silver, _ = _declare_layer_tables(spark, Lake(root), table_format)
    totals = reports.layer_total(bronze, "bronze").unionByName(
        reports.layer_total(silver, "silver")
    )
    return reports.dashboard(silver).unionByName(totals)


def check_lake(
    spark: SparkSession,
    root: str,
    table_format: str = "delta",
    target: str | None = None,
) -> dict[str, DataFrame]:
    """Profile a lake: the most frequent values in bronze and silver, and gold health metrics per state.

    If ``target`` is set, each layer's results are also written to ``<target>/<layer>``, which must not exist.
    """
    bronze, silver, gold = _declare_layer_tables(spark, Lake(root), table_format)
    results = {
        "bronze": quality.most_frequent_values(bronze, quality.BRONZE_CHECK_FIELDS),
        "silver": quality.most_frequent_values(silver, quality.SILVER_CHECK_FIELDS),
        "gold": quality.gold_health(gold),
    }
    if target is None:
        return results
    return {
        layer: write_table(df, f"{target}/{layer}", mode="error")
        for layer, df in results.items()
    }


def _declare_layer_tables(
    spark: SparkSession, lake: Lake, gold_format: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if not storage.exists(spark, lake.bronze("reviews")):
        raise FileNotFoundError(f"there is no lake at {lake.root}")
    return (
        register_external_table(
            spark, "bronze.reviews", BRONZE_REVIEW, lake.bronze("reviews")
        ),
        register_external_table(
            spark, "silver.reviews", SILVER_REVIEW, lake.silver("reviews")
        ),
        register_external_table(
            spark, GOLD_TABLE, GOLD_FACT, lake.gold("fact_review"), gold_format
        ),
    )
