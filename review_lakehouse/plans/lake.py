"""Queries that run against a persisted lakehouse, across its layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from review_lakehouse.analytics.quality import gold_health
from review_lakehouse.jobs.erasure import find_deleted_customers, erase_customers
from review_lakehouse.jobs.reporting import check_lake, report_lake
from review_lakehouse.jobs.statements import start_sql_streams
from review_lakehouse.layers.gold import average_rating_by
from review_lakehouse.layers.silver import silver_reviews
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import GOLD_KEYS, SILVER_REVIEW
from review_lakehouse.sources.catalog import (
    GOLD_TABLE,
    declare_gold,
    refresh_and_read_table,
)
from review_lakehouse.sources.storage import materialize
from review_lakehouse.sources.tables import read_table, write_table
from review_lakehouse.sources.versions import VersionedTable
from review_lakehouse.streaming.refine import start_all_layers, start_gold
from review_lakehouse.streaming.replay import DeliveryReplayer
from review_lakehouse.streaming.sinks import await_all

LAST_DELIVERY_OF_FIRST_RUN = 4

# Spark SQL statements over the ``reviews`` stream and the static ``customer`` view.
STREAM_STATEMENTS = {
    "silver": f"""
        SELECT r.*, {sql.ATTRIBUTE_COLUMNS} FROM reviews r JOIN customer c ON r.customer_id = c.customer_id
        WHERE verified_purchase = 'Y'""",
    "all_reviews": f"""
        SELECT r.*, {sql.ATTRIBUTE_COLUMNS} FROM reviews r LEFT JOIN customer c ON r.customer_id = c.customer_id""",
}


def stored_lake_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all layers, then return the year, gender and state reports and layer totals from the catalog tables.

    Layer validation results are written to the lake under ``exchange/checks``.
    """
    dataset = Dataset(spark, sf_dir, declares=True)
    options = {"clock": col("msg_timestamp"), "table_format": "parquet", "drain": True}
    start_all_layers(
        spark,
        dataset.topic(),
        dataset.path("bronze_customers"),
        dataset.lake.root,
        **options,
    )
    check_lake(
        spark, dataset.lake.root, "parquet", target=dataset.lake.exchange("checks")
    )
    return report_lake(spark, dataset.lake.root, "parquet")


_REPORT_METRICS = "count(*) AS total_reviews, avg(star_rating) AS average_star_rating"
STORED_LAKE_REPORTS_SQL = f"""
    WITH bronze AS MATERIALIZED {sql.MESSAGE_REVIEWS}, silver AS {sql.build_silver_query("bronze", "bronze_customers")}
    SELECT 'year' AS report, year(purchase_date)::VARCHAR AS label, {_REPORT_METRICS} FROM silver GROUP BY ALL
    UNION ALL SELECT 'gender', gender, {_REPORT_METRICS} FROM silver GROUP BY ALL
    UNION ALL SELECT 'state', 'US-' || state, {_REPORT_METRICS} FROM silver GROUP BY ALL
    UNION ALL SELECT 'layer', 'bronze', {_REPORT_METRICS} FROM bronze
    UNION ALL SELECT 'layer', 'silver', {_REPORT_METRICS} FROM silver"""


def register_gold_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold metrics per state, read from the same catalog table after each of two gold stream runs."""
    dataset = Dataset(spark, sf_dir, declares=True)
    silver_df = silver_reviews(dataset.table("bronze_reviews"), dataset.customers())
    replayer = DeliveryReplayer(
        silver_df.select(*GOLD_KEYS, "star_rating", "delivery_no")
    )
    target = dataset.lake.gold("fact_review")
    checkpoint = dataset.lake.checkpoint("gold")

    def run_stream(delivery_numbers: list[int]) -> None:
        replayer.release(delivery_numbers)
        start_gold(
            spark,
            replayer.source,
            target,
            checkpoint,
            table_format="parquet",
            drain=True,
        ).awaitTermination()

    def build_report(run_no: int) -> DataFrame:
        health_df = gold_health(refresh_and_read_table(spark, GOLD_TABLE)).withColumn(
            "run_no", lit(run_no)
        )
        columns = (
            "run_no",
            "state",
            "gold_rows",
            "min_average",
            "max_average",
            "last_stamp",
        )
        return materialize(health_df.select(*columns), "gold-report")

    run_stream(
        [
            delivery_no
            for delivery_no in replayer.waiting
            if delivery_no <= LAST_DELIVERY_OF_FIRST_RUN
        ]
    )
    declare_gold(spark, target, "parquet")
    first_report_df = build_report(1)
    run_stream(replayer.waiting)
    return first_report_df.union(build_report(2))


_WATERMARK = sql.watermark("max(review_timestamp)")
REGISTER_GOLD_TABLE_SQL = f"""
    WITH silver AS (SELECT *, if(delivery_no <= {LAST_DELIVERY_OF_FIRST_RUN}, 1, 2) AS arrival FROM {sql.SILVER}),
    marks AS (
        SELECT 1 AS run_no, {_WATERMARK} AS mark FROM silver WHERE arrival = 1 UNION ALL SELECT 2, {_WATERMARK} FROM silver),
    gold AS (
        SELECT run_no, {sql.GOLD_COLUMNS} FROM silver JOIN marks ON arrival <= run_no AND review_timestamp <= mark
        WHERE (arrival = 2 AND review_timestamp <= (SELECT mark FROM marks WHERE run_no = 1)) IS NOT TRUE GROUP BY ALL)
    SELECT run_no, state, count(*) AS gold_rows, min(average_star_rating) AS min_average,
        max(average_star_rating) AS max_average, max(review_timestamp) AS last_stamp
    FROM gold GROUP BY ALL"""


def sql_stream_to_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two streaming SQL queries, each appending to its own sink, and return the union of their output."""
    dataset = Dataset(spark, sf_dir)
    statements = [
        f"{name}={statement}" for name, statement in STREAM_STATEMENTS.items()
    ]
    streams = [f"reviews={dataset.path('bronze_reviews')}"]
    views = [f"customer={dataset.path('bronze_customers')}"]
    target = dataset.lake.silver("from_sql")
    checkpoint = dataset.lake.checkpoint("sql")
    await_all(
        start_sql_streams(
            spark, statements, streams, target, checkpoint, views=views, drain=True
        )
    )
    sink_dfs = (
        read_table(spark, f"{target}/{name}", SILVER_REVIEW).select(
            lit(name).alias("sink_name"), "*"
        )
        for name in STREAM_STATEMENTS
    )
    return reduce(DataFrame.union, sink_dfs)


SQL_STREAM_TO_SINK_SQL = f"""
    SELECT 'silver' AS sink_name, {sql.SILVER_COLUMNS} FROM {sql.SILVER}
    UNION ALL
    SELECT 'all_reviews', {sql.SILVER_COLUMNS} FROM bronze_reviews LEFT JOIN bronze_customers USING (customer_id)"""


def erase_departed_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase customers missing from the newer export and report the impact per table and ingestion date."""
    dataset = Dataset(spark, sf_dir)
    lake = dataset.lake

    def create_table(df: DataFrame, path: str) -> VersionedTable:
        table = VersionedTable(spark, path, df.schema)
        table.commit(df)
        return table

    customers = create_table(dataset.customers(), lake.bronze("customers"))
    reviews = create_table(dataset.reviews(), lake.bronze("reviews"))
    silver = create_table(
        silver_reviews(reviews.latest(), customers.latest()), lake.silver("reviews")
    )
    gold = create_table(average_rating_by(silver.latest()), lake.gold("fact_review"))
    write_table(
        find_deleted_customers(customers.latest(), dataset.exported_customers()),
        lake.exchange("departed"),
    )
    report_df = erase_customers(
        spark,
        lake.exchange("departed"),
        customers.path,
        reviews.path,
        silver.path,
        gold.path,
    )
    return report_df.drop("still_to_delete")


_INGEST_DATE = f"{sql.to_utc('review_timestamp')}::DATE"
ERASE_DEPARTED_CUSTOMERS_SQL = f"""
    WITH departed AS (
        SELECT DISTINCT customer_id, true AS gone FROM bronze_customers
        ANTI JOIN {sql.EXPORTED_CUSTOMERS} USING (customer_id) WHERE customer_id <> ''),
    silver AS (FROM {sql.SILVER} LEFT JOIN departed USING (customer_id)),
    stored AS (
        SELECT 'bronze.customers' AS table_name, NULL::DATE AS ingest_date, gone, NULL::DOUBLE AS rating
        FROM bronze_customers LEFT JOIN departed USING (customer_id)
        UNION ALL SELECT 'bronze.reviews', {_INGEST_DATE}, gone, star_rating
        FROM bronze_reviews LEFT JOIN departed USING (customer_id)
        UNION ALL SELECT 'silver.reviews', {_INGEST_DATE}, gone, star_rating FROM silver
        UNION ALL SELECT 'gold.fact_review', {_INGEST_DATE}, nullif(count(gone) = count(*), false),
            avg(star_rating) FILTER (gone IS NULL)
        FROM silver GROUP BY {", ".join(GOLD_KEYS)})
    SELECT table_name, ingest_date, count(*) AS rows_before, count(*) - count(gone) AS rows_after,
        avg(rating) FILTER (gone IS NULL) AS average_after
    FROM stored GROUP BY ALL"""
