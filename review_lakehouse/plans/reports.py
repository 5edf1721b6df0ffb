"""Reporting queries for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics import cohorts, reports, sketches
from review_lakehouse.layers.bronze import parse_messages
from review_lakehouse.layers.silver import silver_totals
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.sources.tables import write_table


def reviews_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver reviews per purchase year."""
    return reports.reviews_by_year(Dataset(spark, sf_dir).silver())


REVIEWS_BY_YEAR_SQL = f"""
    SELECT year(purchase_date)::INTEGER AS purchase_year, count(*) AS total_reviews FROM {sql.SILVER} GROUP BY 1"""


def reviews_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of silver reviews per customer gender."""
    return reports.reviews_by_gender(Dataset(spark, sf_dir).silver())


REVIEWS_BY_GENDER_SQL = f"""
    SELECT gender, count(*) AS total_reviews, count(*) / sum(count(*)) OVER () AS share
    FROM {sql.SILVER} GROUP BY 1"""


def average_rating_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average rating of silver reviews per state, with ``US-`` state codes for map charts."""
    return reports.average_rating_by_state(Dataset(spark, sf_dir).silver())


_STATE_COLUMNS = """
    'US-' || state AS state_code, count(star_rating) AS rating_count, avg(star_rating) AS average_star_rating"""
AVERAGE_RATING_BY_STATE_SQL = f"SELECT {_STATE_COLUMNS} FROM {sql.SILVER} GROUP BY 1"


def topic_rating_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and enrich the verified reviews retained in the topic in one batch, and report ratings by state."""
    dataset = Dataset(spark, sf_dir)
    totals_df = silver_totals(
        parse_messages(dataset.topic().read(spark)), dataset.customers()
    )
    return reports.average_rating_by_state_from_totals(totals_df)


TOPIC_RATING_BY_STATE_SQL = f"""
    SELECT {_STATE_COLUMNS} FROM {sql.build_silver_query(sql.MESSAGE_REVIEWS, "bronze_customers")} GROUP BY 1"""


def top_products_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most reviewed products per state, with their average rating in that state."""
    return reports.top_products_by_state(Dataset(spark, sf_dir).silver())


TOP_PRODUCTS_BY_STATE_SQL = f"""
    SELECT state, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, product_id))::INTEGER AS place,
        product_id, count(*) AS review_count, avg(star_rating) AS average_star_rating
    FROM {sql.SILVER} WHERE state <> '' AND product_id <> '' GROUP BY state, product_id QUALIFY place <= 5"""


def rating_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return review count, reviewer count and average rating by gender and ten-year age band at purchase."""
    return reports.rating_by_age_band(Dataset(spark, sf_dir).silver_by_customer())


RATING_BY_AGE_BAND_SQL = rf"""
    WITH born AS (
        SELECT *, CASE WHEN regexp_full_match(date_of_birth, '\d\d\d\d-\d\d-\d\d')
            THEN {sql.calendar_date("date_of_birth")} END AS birth
        FROM {sql.SILVER}),
    aged AS (
        SELECT *, CASE WHEN birth <= purchase_date THEN year(purchase_date) - year(birth)
            - (strftime(purchase_date, '%m%d') < strftime(birth, '%m%d'))::INTEGER END AS age
        FROM born)
    SELECT (age - age % 10)::INTEGER AS age_band, gender, count(*) AS total_reviews,
        count(DISTINCT customer_id) AS reviewer_count, avg(star_rating) AS average_star_rating
    FROM aged GROUP BY 1, 2"""


def verified_rating_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and average rating of verified, unverified and Vine (free-sample) reviews per category."""
    return reports.verified_rating_gap(Dataset(spark, sf_dir).reviews())


VERIFIED_RATING_GAP_SQL = """
    SELECT product_category,
        count(*) FILTER (verified_purchase = 'Y') AS verified_count,
        avg(star_rating) FILTER (verified_purchase = 'Y') AS verified_average,
        count(*) FILTER (verified_purchase IS DISTINCT FROM 'Y') AS other_count,
        avg(star_rating) FILTER (verified_purchase IS DISTINCT FROM 'Y') AS other_average,
        count(*) FILTER (vine = 'Y') AS vine_count,
        avg(star_rating) FILTER (vine = 'Y') AS vine_average
    FROM bronze_reviews WHERE star_rating BETWEEN 1 AND 5 GROUP BY 1"""


def rating_labels_from_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a zero-filled rating histogram per category, labelled from an inline lookup table."""
    return reports.rating_histogram(Dataset(spark, sf_dir).reviews())


RATING_LABELS_FROM_ROWS_SQL = """
    SELECT product_category, stars AS star_rating, stars || if(stars = 1, ' star', ' stars') AS rating_label,
        count(*) FILTER (given = stars) AS review_count
    FROM (SELECT product_category, star_rating AS given, unnest([1, 2, 3, 4, 5]) AS stars FROM bronze_reviews)
    GROUP BY product_category, stars"""


def reviewer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by month of first verified purchase."""
    return cohorts.cohort_retention(Dataset(spark, sf_dir).reviews())


REVIEWER_COHORT_RETENTION_SQL = """
    WITH active AS (
        SELECT customer_id, purchase_date,
            date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM bronze_reviews WHERE verified_purchase = 'Y' AND customer_id <> '' AND purchase_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_reviewers, cohort_size, active_reviewers / cohort_size AS retention
    FROM active JOIN sizes USING (cohort_month) GROUP BY 1, 2, 4"""


def approx_distinct_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct reviewers per state, by year and across all years, from persisted sketches."""
    dataset = Dataset(spark, sf_dir)
    sketches_df = write_table(
        sketches.reviewer_sketches(dataset.silver()),
        dataset.lake.gold("reviewer_sketches"),
    )
    return sketches.distinct_reviewers(sketches_df)


EXACT_DISTINCT_REVIEWERS_SQL = f"""
    SELECT state, grouping(purchase_year) = 1 AS all_years, purchase_year, count(DISTINCT customer_id) AS reviewers
    FROM (SELECT *, year(purchase_date)::INTEGER AS purchase_year FROM {sql.SILVER})
    GROUP BY state, ROLLUP (purchase_year)"""
