"""Exploratory queries over the bronze reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from review_lakehouse.analytics import explore, sketches
from review_lakehouse.functions.reviews import MAX_RATING, is_verified
from review_lakehouse.functions.times import DAY_FORMAT, MINUTE_FORMAT, format_utc
from review_lakehouse.jobs.outbound import extract_sample
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset


def first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview five arbitrary reviews with all columns. The scan stops once the limit is reached."""
    return Dataset(spark, sf_dir).reviews().limit(5)


def spot_check_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic random sample of ten reviews per star rating to JSON and read it back."""
    dataset = Dataset(spark, sf_dir)
    return extract_sample(
        spark, dataset.path("bronze_reviews"), dataset.lake.exchange("sample")
    )


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bronze reviews."""
    return explore.review_totals(Dataset(spark, sf_dir).reviews()).select(
        "record_count"
    )


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM bronze_reviews"


def five_star_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the five-star reviews."""
    return explore.review_totals(Dataset(spark, sf_dir).reviews()).select(
        "five_star_count"
    )


FIVE_STAR_COUNT_SQL = (
    "SELECT count(*) AS five_star_count FROM bronze_reviews WHERE star_rating = 5"
)


def filter_rating(
    spark: SparkSession, sf_dir: str, stars: int = MAX_RATING
) -> DataFrame:
    """Return reviews with the given star rating, five by default."""
    return Dataset(spark, sf_dir).reviews().filter(col("star_rating") == stars)


FILTER_RATING_SQL = (
    "SELECT * EXCLUDE (delivery_no) FROM bronze_reviews WHERE star_rating = 5"
)


def verified_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reviews of verified purchases, including those with no matching customer."""
    return Dataset(spark, sf_dir).reviews().filter(is_verified())


VERIFIED_ONLY_SQL = (
    "SELECT * EXCLUDE (delivery_no) FROM bronze_reviews WHERE verified_purchase = 'Y'"
)


def most_common_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category with the most reviews and its review count."""
    return explore.most_common_category(Dataset(spark, sf_dir).reviews())


MOST_COMMON_CATEGORY_SQL = """
    SELECT product_category, count(*) AS review_count FROM bronze_reviews WHERE product_category IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


def busiest_purchase_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date with the most purchases and its purchase count."""
    return explore.busiest_purchase_date(Dataset(spark, sf_dir).reviews())


BUSIEST_PURCHASE_DATE_SQL = """
    SELECT purchase_date, count(*) AS times_purchased FROM bronze_reviews WHERE purchase_date IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


def most_helpful_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product title and vote count of the review with the most helpful votes."""
    return explore.most_helpful_review(Dataset(spark, sf_dir).reviews())


MOST_HELPFUL_REVIEW_SQL = """
    SELECT product_title, helpful_votes FROM bronze_reviews
    ORDER BY helpful_votes DESC NULLS LAST, review_id, product_title LIMIT 1"""


def top_helpful_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most helpful reviews with all columns."""
    return explore.top_helpful_reviews(
        explore.top_voted_candidates(Dataset(spark, sf_dir).reviews())
    )


TOP_HELPFUL_REVIEWS_SQL = f"""
    SELECT * EXCLUDE (delivery_no) FROM bronze_reviews
    ORDER BY helpful_votes DESC NULLS LAST, review_id, {sql.REVIEW_COLUMNS}, review_timestamp LIMIT 10"""


def vote_count_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-null count and the sum of ``helpful_votes`` per product title."""
    return explore.vote_count_by_product(Dataset(spark, sf_dir).reviews())


VOTE_COUNT_BY_PRODUCT_SQL = """
    SELECT product_title, count(helpful_votes) AS vote_count, sum(helpful_votes)::BIGINT AS total_helpful_votes
    FROM bronze_reviews GROUP BY 1 ORDER BY 2 DESC"""


def purchases_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews per purchase date."""
    return explore.purchases_by_date(Dataset(spark, sf_dir).reviews())


PURCHASES_BY_DATE_SQL = (
    "SELECT purchase_date, count(*) AS purchase_count FROM bronze_reviews GROUP BY 1"
)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the reviews and return the category of each."""
    return explore.distinct_reviews(
        Dataset(spark, sf_dir).reviews(), ["product_category"]
    )


DISTINCT_ROWS_SQL = f"SELECT product_category FROM (SELECT DISTINCT {sql.REVIEW_COLUMNS} FROM bronze_reviews)"


def format_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each review's ingestion timestamp as UTC date-time and date strings."""
    timestamp = col("review_timestamp")
    formatted_cols = [
        format_utc(timestamp, MINUTE_FORMAT).alias("stamp_text"),
        format_utc(timestamp, DAY_FORMAT).alias("date_text"),
    ]
    return (
        Dataset(spark, sf_dir).reviews().select("review_id", timestamp, *formatted_cols)
    )


FORMAT_TIMESTAMPS_SQL = f"""
    SELECT review_id, review_timestamp,
        strftime({sql.to_utc("review_timestamp")}, '%d/%m/%Y %I:%M %p') AS stamp_text,
        strftime({sql.to_utc("review_timestamp")}, '%m/%d/%Y') AS date_text
    FROM bronze_reviews"""


def approx_vote_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of helpful votes per category."""
    return sketches.vote_quantiles(Dataset(spark, sf_dir).reviews())


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products and customers that account for at least 0.5% of reviews, with estimated counts."""
    return sketches.frequent_values(Dataset(spark, sf_dir).reviews())
