"""Machine learning queries on reviews. Predictive models are trained only on purchases before 2023."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from review_lakehouse.models import recommend, regression, segments, suspicion, themes
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset

TRAINING_CUTOFF_DATE = date(2023, 1, 1)


def predict_rating_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the rating of each holdout review from its text alone."""
    return regression.predict_ratings(
        Dataset(spark, sf_dir).reviews(), TRAINING_CUTOFF_DATE
    )


UNSEEN_RATINGS_SQL = f"""
    SELECT review_id, purchase_date, star_rating FROM bronze_reviews
    WHERE (purchase_date < DATE '{TRAINING_CUTOFF_DATE}' AND star_rating BETWEEN 1 AND 5) IS NOT TRUE"""


def predict_review_helpfulness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted helpful vote share of each review since 2023, with the actual share if known."""
    return regression.predict_helpfulness(
        Dataset(spark, sf_dir).reviews(), TRAINING_CUTOFF_DATE
    )


RECENT_HELPFUL_SHARES_SQL = f"""
    SELECT review_id, CASE WHEN total_votes >= 5 AND helpful_votes BETWEEN 0 AND total_votes
        THEN helpful_votes / total_votes END AS actual_share
    FROM bronze_reviews WHERE purchase_date >= DATE '{TRAINING_CUTOFF_DATE}'"""


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen products per reviewer, based on customer-product review history."""
    train_df = (
        Dataset(spark, sf_dir)
        .reviews()
        .filter(col("purchase_date") < TRAINING_CUTOFF_DATE)
    )
    return recommend.recommend_products(train_df)


def reviewer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute behavioural features and assign each reviewer to one of five segments."""
    return segments.segment_reviewers(Dataset(spark, sf_dir).reviews())


REVIEWER_HABITS_SQL = """
    SELECT customer_id, count(*) AS review_count, avg(star_rating) AS average_star_rating,
        count(*) FILTER (verified_purchase = 'Y') / count(*) AS verified_share
    FROM bronze_reviews WHERE star_rating BETWEEN 1 AND 5 AND customer_id <> '' GROUP BY 1"""


def complaint_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract recurring themes from one- and two-star reviews, with their weight per category."""
    return themes.complaint_themes(Dataset(spark, sf_dir).reviews())


def storefront_complaint_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract complaint themes and their weight per category from the second storefront's reviews."""
    return themes.complaint_themes(Dataset(spark, sf_dir).table("storefront_reviews"))


COMPLAINTS_SQL = """
    SELECT product_category, count(*) AS complaint_count FROM bronze_reviews WHERE star_rating IN (1, 2) GROUP BY 1"""


def suspicious_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each account in silver for signs of fake or coordinated reviews."""
    dataset = Dataset(spark, sf_dir)
    return suspicion.suspicious_reviewers(dataset.reviews(), dataset.customers())


def suspicious_reviewers_across_storefronts(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Score each known account for suspicious activity using its reviews from both storefronts."""
    dataset = Dataset(spark, sf_dir)
    return suspicion.suspicious_reviewers(
        dataset.reviews().union(dataset.table("storefront_reviews")),
        dataset.customers(),
    )


VERIFIED_REVIEW_COUNTS_SQL = f"""
    SELECT customer_id, count(DISTINCT CASE WHEN review_id <> '' THEN [review_id]
        ELSE [product_id, purchase_date::VARCHAR] END) AS review_count
    FROM {sql.SILVER} WHERE customer_id <> '' GROUP BY 1"""
