"""Exploratory analysis of typed reviews. Every top-k uses a total ordering, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    struct,
)

from review_lakehouse.functions.fields import row_digest
from review_lakehouse.functions.reviews import MAX_RATING
from review_lakehouse.layers.bronze import read_review_export
from review_lakehouse.schemas import REVIEW
from review_lakehouse.sources.storage import materialize

EXPORT_VIEW = "export_reviews"
PROFILED_COLUMNS = (
    "review_id",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "purchase_date",
)
# Display names for the columns of the purchases-by-date report.
DISPLAY_HEADINGS = {"purchase_date": "date", "purchase_count": "# of purchases"}

_PROFILE_QUERY = """
    WITH category AS (
        SELECT product_category FROM IDENTIFIER(:view) WHERE product_category IS NOT NULL
        GROUP BY product_category ORDER BY count(*) DESC, product_category LIMIT 1
    ), helpful AS (
        SELECT product_title, helpful_votes FROM IDENTIFIER(:view)
        ORDER BY helpful_votes DESC NULLS LAST, review_id NULLS LAST, product_title NULLS LAST LIMIT 1
    ), busiest AS (
        SELECT purchase_date, count(*) AS times_purchased FROM IDENTIFIER(:view) WHERE purchase_date IS NOT NULL
        GROUP BY purchase_date ORDER BY times_purchased DESC, purchase_date LIMIT 1
    ), totals AS (
        SELECT count(*) AS record_count, count_if(star_rating = 5) AS five_star_count FROM IDENTIFIER(:view)
    ), answers AS (
        SELECT *,
            (SELECT product_category FROM category) AS top_category,
            (SELECT struct(*) FROM helpful) AS review,
            (SELECT struct(*) FROM busiest) AS day
        FROM totals
    )
    SELECT record_count, top_category, review.product_title AS most_helpful_title,
        review.helpful_votes AS most_helpful_votes, five_star_count, day.purchase_date, day.times_purchased
    FROM answers
"""


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return a single row with the total and five-star review counts."""
    five_star_count = count_if(col("star_rating") == MAX_RATING)
    return reviews.agg(
        count("*").alias("record_count"), five_star_count.alias("five_star_count")
    )


def _most_frequent_value(
    reviews: DataFrame, column: str, count_alias: str
) -> DataFrame:
    counts = (
        reviews.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_alias))
    )
    return counts.orderBy(desc(count_alias), column).limit(1)


def most_common_category(reviews: DataFrame) -> DataFrame:
    """Return the category with the most reviews, breaking ties by ascending name."""
    return _most_frequent_value(reviews, "product_category", "review_count")


def busiest_purchase_date(reviews: DataFrame) -> DataFrame:
    """Return the date with the most purchases, taking the earliest on a tie. Null dates are ignored."""
    return _most_frequent_value(reviews, "purchase_date", "times_purchased")


def top_helpful_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` reviews by helpful votes. Ties are broken by id, then other columns; nulls sort last."""
    tie_breakers = [
        "review_id",
        *(
            name
            for name in reviews.columns
            if name not in ("review_id", "helpful_votes")
        ),
    ]
    return reviews.orderBy(
        desc_nulls_last("helpful_votes"), *map(asc_nulls_last, tie_breakers)
    ).limit(k)


def top_voted_candidates(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Prefilter to the reviews that could rank in the top ``k`` by helpful votes, including ties.

    The threshold is computed from the votes column alone. On a stored table, predicate pushdown then
    skips nearly all row groups based on their statistics, so their text is never read.
    """
    top_votes = (
        reviews.select("helpful_votes").dropna().orderBy(desc("helpful_votes")).take(k)
    )
    return (
        reviews.filter(col("helpful_votes") >= top_votes[-1][0])
        if 0 < k == len(top_votes)
        else reviews
    )


def most_helpful_review(reviews: DataFrame) -> DataFrame:
    """Return the product title and votes of the review with the most helpful votes."""
    return top_helpful_reviews(
        reviews.select("review_id", "product_title", "helpful_votes"), 1
    ).drop("review_id")


def vote_count_by_product(reviews: DataFrame) -> DataFrame:
    """Return the count and sum of non-null ``helpful_votes`` per product title, ordered by descending count."""
    totals = reviews.groupBy("product_title").agg(
        count("helpful_votes").alias("vote_count"),
        F.sum("helpful_votes").alias("total_helpful_votes"),
    )
    return totals.orderBy(desc("vote_count"), "product_title")


def purchases_by_date(reviews: DataFrame, for_display: bool = False) -> DataFrame:
    """Count reviews per purchase date, optionally renaming the columns for display."""
    counts = reviews.groupBy("purchase_date").agg(count("*").alias("purchase_count"))
    return counts.withColumnsRenamed(DISPLAY_HEADINGS) if for_display else counts


def distinct_reviews(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate reviews on all fields and select ``columns``, which may still contain duplicate values.

    Reviews are compared by a SHA-256 digest of all their fields to avoid shuffling the text.
    """
    return (
        reviews.select(*columns, row_digest(REVIEW.names)).distinct().select(*columns)
    )


def profile(reviews: DataFrame) -> DataFrame:
    """Return one row with the record count, top category, most helpful review, five-star count and busiest date."""
    summary = review_totals(reviews).withColumns(
        {
            "top_category": most_common_category(reviews)
            .select("product_category")
            .scalar(),
            "review": most_helpful_review(reviews).select(struct("*")).scalar(),
            "day": busiest_purchase_date(reviews).select(struct("*")).scalar(),
        }
    )
    return summary.select(
        "record_count",
        "top_category",
        col("review.product_title").alias("most_helpful_title"),
        col("review.helpful_votes").alias("most_helpful_votes"),
        "five_star_count",
        "day.*",
    )


def profile_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Run the SQL equivalent of :func:`profile` against a view or table."""
    return spark.sql(_PROFILE_QUERY, {"view": view_name})


def open_export(
    spark: SparkSession,
    source: str,
    view_name: str = EXPORT_VIEW,
    columns: Sequence[str] = tuple(REVIEW.names),
) -> DataFrame:
    """Register a TSV export as a temp view, materialized as Parquet to avoid decompressing it for every query."""
    reviews = materialize(read_review_export(spark, source).select(*columns), "export")
    reviews.createOrReplaceTempView(view_name)
    return reviews


def explore_export(spark: SparkSession, source: str, use_sql: bool = True) -> DataFrame:
    """Profile a TSV review export from its files, through SQL or through the DataFrame API."""
    reviews = open_export(spark, source, EXPORT_VIEW, PROFILED_COLUMNS)
    return profile_view(spark, EXPORT_VIEW) if use_sql else profile(reviews)
