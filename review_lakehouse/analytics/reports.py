"""Dashboard reports. Averages are computed over individual ratings, never over other averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from review_lakehouse.functions.casts import to_iso_date
from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import (
    has_valid_rating,
    is_free_sample,
    is_verified,
)
from review_lakehouse.functions.times import completed_years
from review_lakehouse.operators.grouping import group_by_each
from review_lakehouse.operators.ranking import top_k_per_group
from review_lakehouse.schemas import INT, TEXT, build_schema
from review_lakehouse.sources.tables import create_dataframe

RATING_LABELS = (
    (1, "1 star"),
    (2, "2 stars"),
    (3, "3 stars"),
    (4, "4 stars"),
    (5, "5 stars"),
)


def _review_count() -> Column:
    return count("*").alias("total_reviews")


def _average_rating() -> Column:
    return avg("star_rating").alias("average_star_rating")


def _state_code() -> Column:
    """Return the state's ISO 3166-2 code, which map charts expect."""
    return concat(lit("US-"), "state")


def reviews_by_year(silver: DataFrame) -> DataFrame:
    """Count reviews per purchase year. Null dates are grouped into one row."""
    return silver.groupBy(year("purchase_date").alias("purchase_year")).agg(
        _review_count()
    )


def reviews_by_gender(silver: DataFrame) -> DataFrame:
    """Compute the count and share of reviews per gender. The grand total reuses the per-gender shuffle."""
    totals = silver.groupBy("gender").agg(_review_count())
    return totals.withColumn(
        "share", col("total_reviews") / totals.agg(F.sum("total_reviews")).scalar()
    )


def average_rating_by_state(silver: DataFrame) -> DataFrame:
    """Compute the rating count and average per ISO state code, for map charts."""
    rating_count = count("star_rating").alias("rating_count")
    return silver.groupBy(_state_code().alias("state_code")).agg(
        rating_count, _average_rating()
    )


def average_rating_by_state_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`average_rating_by_state` from partial ``rating_count`` and ``rating_sum`` aggregates."""
    rating_count = F.sum("rating_count")
    avg_rating = try_divide(F.sum("rating_sum"), rating_count).alias(
        "average_star_rating"
    )
    return totals.groupBy(_state_code().alias("state_code")).agg(
        rating_count.alias("rating_count"), avg_rating
    )


def layer_total(df: DataFrame, label: str) -> DataFrame:
    """Return a layer's row count and average rating as a single dashboard row."""
    return df.agg(
        lit("layer").alias("report"),
        lit(label).alias("label"),
        _review_count(),
        _average_rating(),
    )


def dashboard(silver: DataFrame) -> DataFrame:
    """Combine the year, gender and state reports into one table keyed by ``report`` and ``label``."""
    dimensions = {
        "year": year("purchase_date"),
        "gender": col("gender"),
        "state": _state_code(),
    }
    measures = {"total_reviews": count("*"), "average_star_rating": avg("star_rating")}
    totals = group_by_each(silver, dimensions, measures)
    return totals.withColumnsRenamed({"field_name": "report", "field_value": "label"})


def top_products_by_state(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most reviewed products per state, with their average rating in that state."""
    totals = (
        silver.filter(all_non_empty("state", "product_id"))
        .groupBy("state", "product_id")
        .agg(count("*").alias("review_count"), _average_rating())
    )
    top = top_k_per_group(totals, ["state"], [desc("review_count"), "product_id"], k)
    return top.select(
        "state", "place", "product_id", "review_count", "average_star_rating"
    )


def rating_by_age_band(silver: DataFrame, band_years: int = 10) -> DataFrame:
    """Aggregate reviews, reviewers and average rating by gender and age at purchase. Unknown ages get a null band."""
    reviews = silver.withColumn("birth", to_iso_date(col("date_of_birth")))
    age = completed_years(col("birth"), col("purchase_date"))
    band = (floor(age / band_years) * band_years).cast("int")
    reviewer_count = count_distinct("customer_id").alias("reviewer_count")
    return reviews.groupBy(band.alias("age_band"), "gender").agg(
        _review_count(), reviewer_count, _average_rating()
    )


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compare rating counts and averages per category for verified (kept in silver), unverified and Vine reviews."""
    segments = {
        "verified": is_verified(),
        "other": ~is_verified(),
        "vine": is_free_sample(),
    }
    measures = []
    for name, condition in segments.items():
        rating = when(condition, col("star_rating"))
        measures += [
            count(rating).alias(f"{name}_count"),
            avg(rating).alias(f"{name}_average"),
        ]
    return reviews.filter(has_valid_rating()).groupBy("product_category").agg(*measures)


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Count reviews per category and labelled rating, including zero counts."""
    labels = create_dataframe(
        reviews.sparkSession,
        RATING_LABELS,
        build_schema(star_rating=INT, rating_label=TEXT),
    )
    bins = [
        struct(
            lit(rating).alias("star_rating"),
            count_if(col("star_rating") == rating).alias("review_count"),
        )
        for rating, _ in RATING_LABELS
    ]
    counts = reviews.groupBy("product_category").agg(array(*bins).alias("bars"))
    labelled = counts.select("product_category", inline("bars")).join(
        broadcast(labels), "star_rating"
    )
    return labelled.select(
        "product_category", "star_rating", "rating_label", "review_count"
    )
