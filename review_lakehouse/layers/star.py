"""The gold star schema: an additive fact table with customer, product and date dimensions."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    floor,
    grouping_id,
    lag,
    lead,
    month,
    quarter,
    row_number,
    struct,
    try_divide,
    unix_seconds,
    year,
)

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import max_row_per_key
from review_lakehouse.schemas import CUSTOMER_ATTRIBUTES, SILVER_REVIEW
from review_lakehouse.sources.tables import read_table, write_table

FACT_KEYS = ("customer_id", "product_id", "purchase_date")
PRODUCT_ATTRIBUTES = ("product_parent", "product_title", "product_category")
SOURCE_COLUMNS = (
    *FACT_KEYS,
    "star_rating",
    "review_timestamp",
    *CUSTOMER_ATTRIBUTES,
    *PRODUCT_ATTRIBUTES,
)

_HISTORY_BLOCK_SECONDS = 600


def star_fact(silver: DataFrame) -> DataFrame:
    """Aggregate additive measures per customer, product and date, for deriving totals and weighted averages."""
    return silver.groupBy(*FACT_KEYS).agg(
        count("*").alias("review_count"),
        count("star_rating").alias("rating_count"),
        F.sum("star_rating").alias("rating_sum"),
    )


def dim_customer(silver: DataFrame) -> DataFrame:
    """Return one row per customer. Customer records have no timestamp, so conflicts resolve to the maximum row."""
    return max_row_per_key(silver, ["customer_id"], CUSTOMER_ATTRIBUTES)


def dim_product(silver: DataFrame) -> DataFrame:
    """Return one row per product, with the parent, title and category from its latest review."""
    valid_df = silver.filter(col("product_id").isNotNull())
    latest_df = max_row_per_key(
        valid_df, ["product_id"], ["review_timestamp", *PRODUCT_ATTRIBUTES]
    )
    return latest_df.drop("review_timestamp")


def dim_date(silver: DataFrame) -> DataFrame:
    """Return one row per distinct purchase date, with its year, quarter, month and day."""
    dates_df = (
        silver.select("purchase_date")
        .filter(col("purchase_date").isNotNull())
        .distinct()
    )
    return dates_df.select(
        "purchase_date",
        year("purchase_date").alias("purchase_year"),
        quarter("purchase_date").alias("purchase_quarter"),
        month("purchase_date").alias("purchase_month"),
        dayofmonth("purchase_date").alias("purchase_day"),
    )


def dim_product_history(reviews: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's parent, title and category.

    Rows with unchanged attributes are first dropped within ten-minute blocks. The per-product window
    then processes only the changes and one row per block, regardless of the product's review count.
    """
    attributes = struct(*PRODUCT_ATTRIBUTES)

    def filter_changes(df: DataFrame, *keys) -> DataFrame:
        previous = lag(attributes).over(
            Window.partitionBy(*keys).orderBy("review_timestamp")
        )
        return df.withColumn("changed", ~attributes.eqNullSafe(previous)).filter(
            "changed"
        )

    complete_df = reviews.filter(all_non_empty("product_id", *PRODUCT_ATTRIBUTES))
    snapshots_df = max_row_per_key(
        complete_df, ["product_id", "review_timestamp"], PRODUCT_ATTRIBUTES
    )
    time_block = floor(unix_seconds("review_timestamp") / _HISTORY_BLOCK_SECONDS)
    versions_df = filter_changes(
        filter_changes(snapshots_df, "product_id", time_block), "product_id"
    )
    product_window = Window.partitionBy("product_id").orderBy("review_timestamp")
    return versions_df.select(
        "product_id",
        row_number().over(product_window).alias("version_no"),
        *PRODUCT_ATTRIBUTES,
        col("review_timestamp").alias("valid_from"),
        lead("review_timestamp").over(product_window).alias("valid_to"),
    )


@dataclass(frozen=True)
class Star:
    """The four tables of the star schema, each stored in a directory named after the table."""

    star_fact: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame

    @classmethod
    def write(cls, silver: DataFrame, base_path: str) -> "Star":
        """Overwrite the four tables. ``silver`` is scanned three times, so it should be materialized."""
        fact_df = write_table(star_fact(silver), f"{base_path}/star_fact")
        return cls(
            fact_df,
            write_table(dim_customer(silver), f"{base_path}/dim_customer"),
            write_table(dim_product(silver), f"{base_path}/dim_product"),
            write_table(dim_date(fact_df), f"{base_path}/dim_date"),
        )

    @classmethod
    def read(cls, spark: SparkSession, base_path: str) -> "Star":
        return cls(
            *(spark.read.parquet(f"{base_path}/{table.name}") for table in fields(cls))
        )

    def reporting_dataset(self) -> DataFrame:
        """Join the fact table to all three dimensions without dropping or duplicating rows."""
        return self._joined(self.dim_customer, self.dim_product, self.dim_date)

    def subtotals(self) -> DataFrame:
        """Compute totals and weighted average ratings for every combination of year, gender and state.

        ``rolled_up`` is a bitmask of the rolled-up columns: 4 for year, 2 for gender and 1 for state. The
        fact table is pre-aggregated so that the cube does not expand it eightfold.
        """
        group_cols = ("purchase_year", "gender", "state")
        measures = [
            F.sum(name).alias(name)
            for name in ("review_count", "rating_count", "rating_sum")
        ]
        aggregated_df = (
            self._joined(self.dim_customer, self.dim_date)
            .groupBy(*group_cols)
            .agg(*measures)
        )
        cube_df = aggregated_df.cube(*group_cols).agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("review_count").alias("total_reviews"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias(
                "average_star_rating"
            ),
        )
        return cube_df.select(
            "rolled_up", *group_cols, "total_reviews", "average_star_rating"
        )

    def _joined(self, *dimensions: DataFrame) -> DataFrame:
        result_df = self.star_fact
        for dim_df in dimensions:
            key, *attributes = dim_df.columns
            joined_df = lookup_join(
                result_df,
                dim_df,
                [key],
                "left",
                keys_from=self.star_fact,
                spread_by=FACT_KEYS,
            )
            result_df = joined_df.select(*result_df.columns, *attributes)
        return result_df


def build_star(spark: SparkSession, silver: str, target: str) -> Star:
    """Run a full refresh of the star schema from the stored silver table."""
    return Star.write(read_table(spark, silver, SILVER_REVIEW), target)
