"""Data quality queries for the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from review_lakehouse.analytics import quality
from review_lakehouse.layers.gold import average_rating_by
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER, GOLD_FACT, SILVER_REVIEW
from review_lakehouse.sources.catalog import (
    declare_layers,
    register_external_table,
    describe_columns,
)
from review_lakehouse.sources.tables import write_table
from review_lakehouse.sources.versions import BatchLog
from review_lakehouse.streaming.monitors import LATENESS, start_lateness_audit
from review_lakehouse.streaming.replay import DeliveryReplayer


def register_layer_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The columns and counts of bronze.reviews, bronze.customers and silver.reviews, once declared."""
    dataset = Dataset(spark, sf_dir, declares=True)
    reviews_path = dataset.lake.bronze("reviews")
    customers_path = dataset.lake.bronze("customers")
    write_table(dataset.reviews(), reviews_path)
    write_table(dataset.customers(), customers_path)
    tables = declare_layers(spark, reviews_path, customers_path, dataset.store_silver())
    profile_dfs = [
        describe_columns(spark.table(name)).select(lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


REGISTER_LAYER_TABLES_SQL = f"WITH silver AS MATERIALIZED {sql.SILVER}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {position} AS column_no, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, count({field.name}) AS non_null_count
    FROM {relation}"""
    for table, relation, schema in (
        ("bronze.reviews", "bronze_reviews", BRONZE_REVIEW),
        ("bronze.customers", "bronze_customers", CUSTOMER),
        ("silver.reviews", "silver", SILVER_REVIEW),
    )
    for position, field in enumerate(schema, start=1)
)


def _build_top_values_sql(relation: str, fields: tuple[str, ...]) -> str:
    timestamp_expr = (
        f"strftime({sql.to_utc('review_timestamp')}, '%Y-%m-%d %H:%M:%S.%f')"
    )
    string_exprs = ", ".join(
        timestamp_expr if name == "review_timestamp" else f"{name}::VARCHAR"
        for name in fields
    )
    return f"""
        SELECT field_name,
            (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value))::INTEGER AS place,
            field_value, count(*) AS row_count
        FROM (SELECT unnest({list(fields)}) AS field_name, unnest([{string_exprs}]) AS field_value FROM {relation})
        GROUP BY field_name, field_value QUALIFY place <= 10"""


def validate_bronze_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent titles, ratings and ingestion timestamps in the bronze external table."""
    bronze_df = register_external_table(
        spark,
        "checked_bronze",
        BRONZE_REVIEW,
        Dataset(spark, sf_dir).path("bronze_reviews"),
    )
    return quality.most_frequent_values(bronze_df, quality.BRONZE_CHECK_FIELDS)


VALIDATE_BRONZE_LAYER_SQL = _build_top_values_sql(
    "bronze_reviews", quality.BRONZE_CHECK_FIELDS
)


def validate_silver_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values for each of seven columns in the silver external table."""
    silver_df = register_external_table(
        spark,
        "checked_silver",
        SILVER_REVIEW,
        Dataset(spark, sf_dir, declares=True).store_silver(),
    )
    return quality.most_frequent_values(silver_df, quality.SILVER_CHECK_FIELDS)


VALIDATE_SILVER_LAYER_SQL = _build_top_values_sql(
    sql.SILVER, quality.SILVER_CHECK_FIELDS
)


def validate_gold_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report null and out-of-range averages and the timestamp range per state in the persisted gold fact table."""
    dataset = Dataset(spark, sf_dir, declares=True)
    gold_path = dataset.lake.gold("fact_review")
    write_table(average_rating_by(dataset.silver()), gold_path)
    return quality.gold_health(
        register_external_table(spark, "checked_gold", GOLD_FACT, gold_path)
    )


VALIDATE_GOLD_LAYER_SQL = f"""
    SELECT state, count(*) AS gold_rows, count(*) - count(average_star_rating) AS null_averages,
        count(*) FILTER (average_star_rating NOT BETWEEN 1 AND 5) AS out_of_range,
        min(average_star_rating) AS min_average, max(average_star_rating) AS max_average,
        min(review_timestamp) AS first_stamp, max(review_timestamp) AS last_stamp
    FROM (SELECT {sql.GOLD_COLUMNS} FROM {sql.SILVER} GROUP BY ALL) GROUP BY state"""


def cast_failure_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw ratings, votes and dates of the review export that conversion turns into null."""
    return quality.cast_failures(Dataset(spark, sf_dir).exported_reviews())


CAST_FAILURE_AUDIT_SQL = f"""
    SELECT field_name, raw_value, count(*) AS row_count
    FROM (UNPIVOT {sql.EXPORTED_TEXT} ON star_rating, helpful_votes, total_votes, purchase_date
        INTO NAME field_name VALUE raw_value)
    WHERE CASE WHEN field_name = 'purchase_date' THEN {sql.calendar_date("raw_value")} IS NULL
        ELSE {sql.whole_number("raw_value")} IS NULL END
    GROUP BY ALL"""


def bronze_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bronze reviews that violate each of seven data quality rules."""
    dataset = Dataset(spark, sf_dir)
    return quality.bronze_rule_failures(dataset.reviews(), dataset.customers())


_RULE_VIOLATIONS = {
    "missing_id": "(review_id <> '' AND customer_id <> '' AND product_id <> '') IS NOT TRUE",
    "repeated_review_id": """review_id <> ''
        AND review_id IN (SELECT review_id FROM bronze_reviews GROUP BY 1 HAVING count(*) > 1)""",
    "unknown_customer": """customer_id <> ''
        AND (customer_id IN (SELECT customer_id FROM bronze_customers)) IS NOT TRUE""",
    "bad_rating": "star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5",
    "bad_votes": """helpful_votes IS NULL OR total_votes IS NULL
        OR helpful_votes < 0 OR total_votes < 0 OR helpful_votes > total_votes""",
    "bad_flag": "(vine IN ('Y', 'N') AND verified_purchase IN ('Y', 'N')) IS NOT TRUE",
    "bad_date": f"purchase_date IS NULL OR purchase_date > {sql.to_utc('review_timestamp')}::DATE",
}
BRONZE_QUALITY_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) FILTER ({predicate}) AS failed_rows, count(*) AS checked_rows"
    " FROM bronze_reviews"
    for rule, predicate in _RULE_VIOLATIONS.items()
)


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per ingestion date, accounting for dropped rows and join fan-out."""
    dataset = Dataset(spark, sf_dir)
    return quality.reconcile_layers(dataset.reviews(), dataset.customers())


LAYER_RECONCILIATION_SQL = f"""
    SELECT {sql.to_utc("review_timestamp")}::DATE AS ingest_date, count(*) AS bronze_rows,
        count(*) FILTER (NOT verified) AS unverified_rows,
        count(*) FILTER (verified AND matches = 0) AS unmatched_rows,
        sum(if(verified AND matches > 0, matches - 1, 0))::BIGINT AS extra_rows,
        sum(if(verified, matches, 0))::BIGINT AS silver_rows
    FROM (
        SELECT review_timestamp, verified_purchase IS NOT DISTINCT FROM 'Y' AS verified,
            (SELECT count(*) FROM bronze_customers c WHERE c.customer_id = r.customer_id) AS matches
        FROM bronze_reviews r)
    GROUP BY 1"""


def stream_lateness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a streaming audit that counts the late reviews a ten-second watermark would drop per delivery."""
    dataset = Dataset(spark, sf_dir)
    replayer = DeliveryReplayer(dataset.table("bronze_reviews"))
    target = dataset.lake.gold("lateness")
    late_reviews_path = dataset.lake.bronze("late_reviews")
    checkpoint = dataset.lake.checkpoint("lateness")
    replayer.feed(
        start_lateness_audit(
            spark, replayer.source, target, late_reviews_path, checkpoint
        )
    )
    return BatchLog(spark, target, LATENESS).read().drop("next_watermark_time")


_MAX_PRIOR_TIMESTAMP = """
    max(review_timestamp) OVER (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
STREAM_LATENESS_AUDIT_SQL = f"""
    SELECT delivery_no, count(*) AS row_count, watermark_time,
        count(*) FILTER (review_timestamp <= watermark_time) AS late_rows,
        min(review_timestamp) FILTER (review_timestamp <= watermark_time) AS oldest_late_stamp
    FROM (SELECT *, {sql.watermark(_MAX_PRIOR_TIMESTAMP)} AS watermark_time FROM bronze_reviews)
    GROUP BY delivery_no, watermark_time"""
