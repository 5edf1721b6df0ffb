"""Erase customers, including their reviews and personal data, from every layer.

Each affected table is committed as a new version, so a failed run leaves all tables readable and a rerun
completes the erasure. An unversioned Parquet table, such as a streaming sink, is superseded by the
versioned table ``<path>_erased``; stop its writer first.

Erased rows remain on disk until the superseded folders are deleted. Those written by this run are removed
automatically. The rest are reported in ``still_to_delete``, because the library never deletes its inputs.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, create_map, lit
from pyspark.sql.types import StructType

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.times import utc_date
from review_lakehouse.layers.gold import average_rating_by
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER, GOLD_FACT, SILVER_REVIEW
from review_lakehouse.sources.storage import materialize
from review_lakehouse.sources.tables import require_format, require_row_count
from review_lakehouse.sources.versions import (
    VersionedTable,
    get_current_folder,
    read_current,
    superseded_folders,
)

_KEY = ["customer_id"]


class _Layer:
    def __init__(
        self, spark: SparkSession, name: str, path: str, schema: StructType
    ) -> None:
        require_format(spark, path, "parquet")
        self.spark = spark
        self.name = name
        self.path = path
        self.is_plain = get_current_folder(spark, path) == path
        self.versions = VersionedTable(
            spark, f"{path.rstrip('/')}_erased" if self.is_plain else path, schema
        )

    def rows(self) -> DataFrame:
        path = self.versions.path if self.versions.folders else self.path
        return read_current(self.spark, path, self.versions.schema)

    def rows_of(self, ids: DataFrame) -> int:
        return lookup_join(self.rows().select(_KEY), ids, _KEY, "left_semi").count()

    def without(self, ids: DataFrame) -> DataFrame:
        return lookup_join(self.rows(), ids, _KEY, "left_anti")

    def purge(self) -> list[str]:
        """Delete the superseded folders written by this run and return the paths of the remaining ones."""
        self.versions.expire(keep=1)
        unversioned_paths = (
            [self.path] if self.is_plain and self.versions.folders else []
        )
        return [*unversioned_paths, *superseded_folders(self.spark, self.versions.path)]

    def figures(self) -> DataFrame:
        """Return the row count (``rows``) and average rating (``average``) per ingestion date."""
        df = self.rows()
        timestamp = (
            col("review_timestamp")
            if "review_timestamp" in df.columns
            else lit(None).cast("timestamp")
        )
        rating = next(
            (name for name in df.columns if name.endswith("star_rating")),
            lit(None).cast("int"),
        )
        grouped = df.groupBy(
            lit(self.name).alias("table_name"), utc_date(timestamp).alias("ingest_date")
        )
        return grouped.agg(count("*").alias("rows"), avg(rating).alias("average"))


def find_deleted_customers(existing: DataFrame, export: DataFrame) -> DataFrame:
    """Return the IDs of existing customers that are missing from a newer export."""
    existing_ids, export_ids = (
        df.filter(all_non_empty(*_KEY)).select(_KEY).distinct()
        for df in (existing, export)
    )
    return existing_ids.join(export_ids, _KEY, "left_anti")


def erase_customers(
    spark: SparkSession, ids: str, customers: str, reviews: str, silver: str, gold: str
) -> DataFrame:
    """Erase the customers listed in a Parquet table of IDs from bronze, silver and gold, and return a report.

    Gold is rebuilt from the remaining silver rows, without a watermark. Tables with no matching IDs are
    not rewritten. The report gives before and after row counts per table and ingestion date.
    """
    ids_to_erase = (
        spark.read.parquet(ids)
        .select(col("customer_id").cast("string"))
        .filter(all_non_empty(*_KEY))
    )
    ids_to_erase = materialize(ids_to_erase.distinct(), "erased-ids")
    keyed_layers = [
        _Layer(spark, "bronze.customers", customers, CUSTOMER),
        _Layer(spark, "bronze.reviews", reviews, BRONZE_REVIEW),
        _Layer(spark, "silver.reviews", silver, SILVER_REVIEW),
    ]
    gold_layer = _Layer(spark, "gold.fact_review", gold, GOLD_FACT)

    def compute_stats() -> DataFrame:
        return materialize(
            reduce(
                DataFrame.union,
                (layer.figures() for layer in (*keyed_layers, gold_layer)),
            ),
            "erasure-figures",
        )

    stats_before = compute_stats()
    for layer in keyed_layers:
        if layer.rows_of(ids_to_erase):
            # Commit gold before silver: gold has no customer IDs, so a rerun could not detect that it is stale.
            if layer is keyed_layers[-1]:
                gold_layer.versions.commit(
                    average_rating_by(layer.without(ids_to_erase))
                )
            layer.versions.commit(layer.without(ids_to_erase))
            require_row_count(
                layer.rows_of(ids_to_erase), 0, f"erased customers in {layer.name}"
            )

    pending_deletes = (
        lit(item)
        for layer in (*keyed_layers, gold_layer)
        for item in (layer.name, layer.purge())
    )
    keys = ["table_name", "ingest_date"]
    report = stats_before.select(*keys, col("rows").alias("rows_before")).unionByName(
        compute_stats(), allowMissingColumns=True
    )
    return report.groupBy(*keys).agg(
        F.max("rows_before").alias("rows_before"),
        coalesce(F.max("rows"), lit(0)).alias("rows_after"),
        F.max("average").alias("average_after"),
        create_map(*pending_deletes)[col("table_name")]
        .cast("array<string>")
        .alias("still_to_delete"),
    )
