"""Access to the input tables of the predefined queries and the source feeds captured in them."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from review_lakehouse.layers.lake import Lake
from review_lakehouse.layers.silver import silver_reviews
from review_lakehouse.operators.joins import balanced_join
from review_lakehouse.operators.sizing import repartition_if_small
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    CUSTOMER,
    DELIVERED_REVIEW,
    FILE_LINE,
    REVIEW,
    SCORE,
    TOPIC_RECORD,
)
from review_lakehouse.sources.delimited import parse_tsv_lines, write_csv, write_lines
from review_lakehouse.sources.storage import new_scratch_path
from review_lakehouse.sources.tables import read_table
from review_lakehouse.sources.topics import FolderTopic

TABLES = {
    "bronze_reviews": DELIVERED_REVIEW,
    "bronze_customers": CUSTOMER,
    "review_messages": TOPIC_RECORD,
    "review_lines": FILE_LINE,
    "customer_lines": FILE_LINE,
    "game_scores": SCORE,
    "storefront_reviews": BRONZE_REVIEW,
}

# Session config: a persistent root directory for query output, used instead of scratch space.
LAKE_ROOT_CONFIG_KEY = "spark.reviewLakehouse.lakeRoot"


class Dataset:
    """A directory of read-only Parquet tables, each a file or subdirectory named ``<name>.parquet``.

    Set ``declares`` if the query registers its output in the catalog.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, declares: bool = False
    ) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.declares = declares

    @cached_property
    def lake(self) -> Lake:
        """An empty lakehouse for query output, in scratch space unless the session configures a root.

        Data files must outlast the catalog entries that reference them, so with a persistent metastore,
        registered output defaults to the warehouse directory.
        """
        conf = self.spark.conf
        root = conf.get(LAKE_ROOT_CONFIG_KEY, None)
        if (
            not root
            and self.declares
            and conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            root = conf.get("spark.sql.warehouse.dir")
        return Lake(
            f"{root}/lake-{uuid.uuid4().hex}"
            if root
            else new_scratch_path(self.spark, "lake")
        )

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLES[name])

    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.path("bronze_reviews"), BRONZE_REVIEW)

    def customers(self) -> DataFrame:
        return self.table("bronze_customers")

    def scores(self) -> DataFrame:
        return self.table("game_scores")

    def topic(self) -> FolderTopic:
        return FolderTopic(self.path("review_messages"))

    def silver(self) -> DataFrame:
        return silver_reviews(self.reviews(), self.customers())

    def silver_by_customer(self) -> DataFrame:
        """Return silver reviews using a join that handles skew even when the result is grouped by customer."""
        return silver_reviews(self.reviews(), self.customers(), join=balanced_join)

    def store_silver(self, *columns: str) -> str:
        """Write silver reviews to the lake, optionally limited to ``columns``, and return the output path."""
        output_path = self.lake.silver("reviews")
        silver_df = silver_reviews(
            repartition_if_small(self.reviews()), self.customers()
        )
        silver_df.select(*columns or silver_df.columns).write.parquet(output_path)
        return output_path

    def exported_reviews(self) -> DataFrame:
        """The rows of the review export, as text."""
        return parse_tsv_lines(self.table("review_lines"), REVIEW)

    def exported_customers(self) -> DataFrame:
        return parse_tsv_lines(self.table("customer_lines"), CUSTOMER)

    def review_files(self) -> str:
        """Restore the review export as gzip TSV files; return their folder."""
        return self._restore("review_lines", REVIEW)

    def customer_files(self) -> str:
        return self._restore("customer_lines", CUSTOMER)

    def score_files(self, header_in_each: bool = True) -> str:
        """Write the scores as CSV, with a header per file or one header-only file, and return the directory."""
        output_path = self.lake.exchange("game_scores")
        if not header_in_each:
            write_csv(self.scores().limit(0), output_path)
        write_csv(
            repartition_if_small(self.scores()),
            output_path,
            header=header_in_each,
            mode="append",
        )
        return output_path

    def _restore(self, table_name: str, schema: StructType) -> str:
        # Avoid partitioning by source file: one file may contain most of the rows,
        # and would then be written, and later decompressed, by a single task.
        output_path = self.lake.exchange(table_name)
        lines_df = self.table(table_name).filter(col("line_no") != 1)
        write_lines(
            repartition_if_small(lines_df).select("line_text"),
            schema.names,
            output_path,
        )
        return output_path
