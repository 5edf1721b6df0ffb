"""Cohort retention analysis for reviewers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, trunc

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import is_verified


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first verified purchase.

    Reviews are first deduplicated by customer and month, so each window partition has at most one row per month.
    """
    purchases = reviews.filter(
        is_verified() & all_non_empty("customer_id") & col("purchase_date").isNotNull()
    )
    active_months = purchases.select(
        "customer_id", trunc("purchase_date", "month").alias("month")
    ).distinct()
    counts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_reviewers"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohorts = counts.withColumn(
        "cohort_size",
        F.max("active_reviewers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn("retention", col("active_reviewers") / col("cohort_size"))
