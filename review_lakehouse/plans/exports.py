"""Queries that read or write the TSV exports."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics.explore import explore_export
from review_lakehouse.jobs import outbound, personas, refresh
from review_lakehouse.jobs.batch import run_batch
from review_lakehouse.layers import bronze
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import REVIEW
from review_lakehouse.sources.delimited import read_tsv
from review_lakehouse.sources.inference import describe_inferred


def scan_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw reviews from the gzip TSV export, with all columns as strings."""
    return read_tsv(spark, Dataset(spark, sf_dir).review_files(), REVIEW)


SCAN_TSV_SQL = f"SELECT * FROM {sql.EXPORTED_TEXT}"


def cast_numeric_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each exported review's rating and vote counts, cast to integers."""
    reviews_df = bronze.cast_review_fields(Dataset(spark, sf_dir).exported_reviews())
    return reviews_df.select("star_rating", "helpful_votes", "total_votes")


CAST_NUMERIC_COLUMNS_SQL = (
    f"SELECT star_rating, helpful_votes, total_votes FROM {sql.EXPORTED_REVIEWS}"
)


def infer_review_file_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each column of the review export with the type inferred from all its values, and their number."""
    return describe_inferred(spark, Dataset(spark, sf_dir).review_files())


INFER_REVIEW_FILE_SCHEMA_SQL = f"WITH export AS MATERIALIZED {sql.EXPORTED_TEXT}" + " UNION ALL ".join(
    rf"""
    SELECT {column_no} AS column_no, '{name}' AS column_name,
        CASE WHEN count(*) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, {sql.DECIMAL_PATTERN})) THEN 'double'
            ELSE 'string' END AS data_type,
        count(*) AS non_null_count
    FROM (SELECT {name} AS v FROM export WHERE {name} IS NOT NULL)"""
    for column_no, name in enumerate(REVIEW.names, start=1)
)


def explore_review_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The review export's size, top category, most helpful review, five-star count and busiest date."""
    return explore_export(spark, Dataset(spark, sf_dir).review_files())


EXPLORE_REVIEW_FILE_SQL = f"""
    WITH reviews AS MATERIALIZED {sql.EXPORTED_REVIEWS},
    helpful AS (FROM reviews ORDER BY helpful_votes DESC NULLS LAST, review_id, product_title LIMIT 1),
    busiest AS (
        SELECT purchase_date, count(*) AS n FROM reviews WHERE purchase_date IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
    SELECT count(*) AS record_count,
        (SELECT product_category FROM reviews WHERE product_category IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category,
        (SELECT product_title FROM helpful) AS most_helpful_title,
        (SELECT helpful_votes FROM helpful) AS most_helpful_votes,
        count(*) FILTER (star_rating = 5) AS five_star_count,
        (SELECT purchase_date FROM busiest) AS purchase_date,
        (SELECT n FROM busiest) AS times_purchased
    FROM reviews"""


def top_helpful_reviews_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the export's ten most helpful reviews to JSON and read them back."""
    dataset = Dataset(spark, sf_dir)
    return outbound.extract_top_helpful(
        spark, dataset.review_files(), dataset.lake.exchange("top_helpful")
    )


TOP_HELPFUL_REVIEWS_JSON_SQL = f"""
    SELECT * FROM {sql.EXPORTED_REVIEWS}
    ORDER BY helpful_votes DESC NULLS LAST, review_id, {sql.REVIEW_COLUMNS} LIMIT 10"""


def stamped_titles_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each exported review's product title and formatted load timestamp to JSON and read them back."""
    dataset = Dataset(spark, sf_dir)
    return outbound.extract_titles(
        spark, dataset.review_files(), dataset.lake.exchange("titles")
    )


EXPORTED_TITLES_SQL = f"SELECT product_title FROM {sql.EXPORTED_TEXT}"


def bronze_reviews_static_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed, stamped bronze table loaded from the review export."""
    dataset = Dataset(spark, sf_dir)
    return bronze.load_reviews(
        spark, dataset.review_files(), dataset.lake.bronze("reviews_static")
    )


TYPED_EXPORT_SQL = f"SELECT * FROM {sql.EXPORTED_REVIEWS}"


def bronze_customers_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bronze customer table loaded from the customer export."""
    dataset = Dataset(spark, sf_dir)
    return bronze.load_customers(
        spark, dataset.customer_files(), dataset.lake.bronze("customers")
    )


BRONZE_CUSTOMERS_LOAD_SQL = f"SELECT * FROM {sql.EXPORTED_CUSTOMERS}"


def derive_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deterministic synthetic customer records for the export's reviewers and read them back."""
    dataset = Dataset(spark, sf_dir)
    return personas.derive_customers(
        spark, dataset.review_files(), dataset.lake.exchange("customers")
    )


EXPORTED_REVIEWERS_SQL = f"SELECT DISTINCT customer_id FROM {sql.EXPORTED_TEXT} WHERE customer_id IS NOT NULL"


def export_reviews_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export bronze reviews to TSV and return the lines. Rows with a tab or line break are quarantined."""
    dataset = Dataset(spark, sf_dir)
    output_path = dataset.lake.exchange("reviews")
    rejects_path = dataset.lake.exchange("rejected_reviews")
    return outbound.export_reviews(
        spark, dataset.path("bronze_reviews"), output_path, rejects_path
    )


EXPORT_REVIEWS_TSV_SQL = rf"""
    SELECT {sql.REVIEW_LINE} AS line_text FROM bronze_reviews
    WHERE NOT regexp_matches(concat({sql.REVIEW_COLUMNS}), '[\t\r\n]')"""


def files_to_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the year, gender and state reports from the review and customer exports in one batch."""
    dataset = Dataset(spark, sf_dir)
    return run_batch(
        spark, dataset.review_files(), dataset.customer_files(), dataset.lake.root
    )


FILES_TO_DASHBOARD_SQL = f"""
    SELECT report, label, count(*) AS total_reviews, avg(star_rating) AS average_star_rating
    FROM (
        SELECT star_rating, unnest(['year', 'gender', 'state']) AS report,
            unnest([CAST(year(purchase_date) AS VARCHAR), gender, 'US-' || state]) AS label
        FROM {sql.build_silver_query(sql.EXPORTED_REVIEWS, sql.EXPORTED_CUSTOMERS)})
    GROUP BY ALL"""


def customer_refresh_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the newer export into the existing customers and return each record with its change type."""
    dataset = Dataset(spark, sf_dir)
    return refresh.upsert_customers(
        dataset.exported_customers(),
        dataset.customers(),
        dataset.lake.silver("customers"),
    )


CUSTOMER_REFRESH_UPSERT_SQL = f"""
    WITH old AS (
        SELECT customer_id, struct_pack({sql.ATTRIBUTE_COLUMNS}) AS o
        FROM {sql.greatest("bronze_customers", "customer_id", sql.ATTRIBUTE_COLUMNS)}),
    new AS (
        SELECT customer_id, struct_pack({sql.ATTRIBUTE_COLUMNS}) AS n
        FROM {sql.greatest(sql.EXPORTED_CUSTOMERS, "customer_id", sql.ATTRIBUTE_COLUMNS)})
    SELECT customer_id, unnest(coalesce(n, o)),
        CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN new.customer_id IS NULL THEN 'retained'
            WHEN o IS NOT DISTINCT FROM n THEN 'unchanged' ELSE 'updated' END AS change_kind
    FROM old FULL JOIN new USING (customer_id) WHERE customer_id IS NOT NULL"""


def review_file_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's current rating and vote counts after merging the newer export with bronze."""
    dataset = Dataset(spark, sf_dir)
    export_df = bronze.cast_review_fields(dataset.exported_reviews())
    return refresh.upsert_reviews(
        export_df, dataset.reviews(), dataset.lake.silver("review_figures")
    )


_METRIC_COLUMNS = "total_votes, helpful_votes, star_rating"
REVIEW_FILE_UPSERT_SQL = f"""
    WITH old AS (
        SELECT review_id, struct_pack(star_rating, helpful_votes, total_votes) AS o
        FROM {sql.greatest("bronze_reviews", "review_id", f"review_timestamp, {_METRIC_COLUMNS}")}),
    new AS (
        SELECT review_id, struct_pack(star_rating, helpful_votes, total_votes) AS n
        FROM {sql.greatest(sql.EXPORTED_REVIEWS, "review_id", _METRIC_COLUMNS)})
    SELECT review_id, unnest(coalesce(n, o)),
        CASE WHEN old.review_id IS NULL THEN 'inserted' WHEN new.review_id IS NULL THEN 'retained'
            WHEN o IS NOT DISTINCT FROM n THEN 'unchanged' ELSE 'updated' END AS change_kind
    FROM old FULL JOIN new USING (review_id) WHERE review_id <> ''"""
