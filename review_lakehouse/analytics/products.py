"""Per-product reports. Windows run over daily or monthly aggregates to avoid skew from popular products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import (
    MAX_RATING,
    MIN_RATING,
    has_valid_rating,
    is_verified,
)


def product_scorecard(reviews: DataFrame) -> DataFrame:
    """Return each product's review and reviewer counts, rating metrics, most helpful review and busiest date."""
    reviews = reviews.filter(all_non_empty("product_id"))
    votes = col("helpful_votes")
    review_id = col("review_id")
    helpful_sort_key = struct(
        votes.isNull(), -votes.cast("long"), review_id.isNull(), review_id, votes
    )
    daily_totals = reviews.groupBy("product_id", "purchase_date").agg(
        count("*").alias("reviews"),
        count_if(col("star_rating") == MAX_RATING).alias("five_stars"),
        count("star_rating").alias("ratings"),
        F.sum("star_rating").alias("rating_sum"),
        F.min(helpful_sort_key).alias("most_helpful"),
    )
    busiest_sort_key = when(
        col("purchase_date").isNotNull(), struct(-col("reviews"), "purchase_date")
    )
    totals = daily_totals.groupBy("product_id").agg(
        F.sum("reviews").alias("review_count"),
        F.sum("five_stars").alias("five_star_count"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("average_star_rating"),
        F.min("most_helpful").alias("most_helpful"),
        F.min(busiest_sort_key)["purchase_date"].alias("busiest_date"),
    )
    reviewer_id = when(all_non_empty("customer_id"), col("customer_id"))
    reviewer_counts = reviews.groupBy("product_id").agg(
        count_distinct(reviewer_id).alias("reviewer_count")
    )
    return totals.join(reviewer_counts, "product_id").select(
        "product_id",
        "review_count",
        "reviewer_count",
        "five_star_count",
        "average_star_rating",
        col("most_helpful.review_id").alias("most_helpful_review_id"),
        col("most_helpful.helpful_votes").alias("most_helpful_votes"),
        "busiest_date",
    )


def product_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute the monthly, running and previous-month average rating per product and purchase month."""
    rated = reviews.filter(
        all_non_empty("product_id")
        & col("purchase_date").isNotNull()
        & has_valid_rating()
    )
    monthly_totals = rated.groupBy(
        "product_id", trunc("purchase_date", "month").alias("month_start")
    ).agg(count("*").alias("rating_count"), F.sum("star_rating").alias("rating_sum"))
    window = Window.partitionBy("product_id").orderBy("month_start")
    avg_rating = col("rating_sum") / col("rating_count")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return monthly_totals.select(
        "product_id",
        "month_start",
        "rating_count",
        avg_rating.alias("average_star_rating"),
        (F.sum("rating_sum").over(window) / F.sum("rating_count").over(window)).alias(
            "running_average"
        ),
        when(is_consecutive_month, lag(avg_rating).over(window)).alias(
            "previous_average"
        ),
    )


def rating_bursts(
    reviews: DataFrame, min_reviews: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a product's count for one rating reaches ``min_reviews`` and exceeds its lookback total."""
    valid_reviews = reviews.filter(
        all_non_empty("product_id") & col("purchase_date").isNotNull()
    )
    daily_counts = valid_reviews.groupBy(
        "product_id", "star_rating", "purchase_date"
    ).agg(
        count("*").alias("burst_count"),
        count_if(~is_verified()).alias("unverified_count"),
    )
    window = Window.partitionBy("product_id", "star_rating").orderBy(
        unix_date("purchase_date")
    )
    prior_count = coalesce(
        F.sum("burst_count").over(window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    candidates = daily_counts.withColumn("prior_count", prior_count)
    return candidates.filter(
        (col("burst_count") >= min_reviews) & (col("burst_count") > col("prior_count"))
    )


def one_star_bursts(reviews: DataFrame) -> DataFrame:
    """Find bursts of one-star reviews, with the unverified review count for each."""
    bursts = rating_bursts(reviews.filter(col("star_rating") == MIN_RATING))
    one_star_count = col("burst_count").alias("one_star_count")
    return bursts.select(
        "product_id", "purchase_date", one_star_count, "prior_count", "unverified_count"
    )
