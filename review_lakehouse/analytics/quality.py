"""Data quality checks for source feeds and lakehouse layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from review_lakehouse.functions.casts import cast_text
from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import (
    MAX_RATING,
    MIN_RATING,
    has_valid_rating,
    is_verified,
)
from review_lakehouse.functions.times import utc_date
from review_lakehouse.operators.grouping import group_by_each
from review_lakehouse.operators.ranking import top_k_per_group, add_preceding_aggregate
from review_lakehouse.schemas import REVIEW, TEXT

BRONZE_CHECK_FIELDS = ("product_title", "star_rating", "review_timestamp")
SILVER_CHECK_FIELDS = (*BRONZE_CHECK_FIELDS, "customer_name", "gender", "city", "state")


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each column's ``k`` most frequent values as strings, including nulls, to spot-check a layer."""
    counts = group_by_each(
        df, {name: col(name) for name in columns}, {"row_count": count("*")}
    )
    top = top_k_per_group(
        counts, ["field_name"], [desc("row_count"), asc_nulls_last("field_value")], k
    )
    return top.select("field_name", "place", "field_value", "row_count")


def gold_health(gold: DataFrame) -> DataFrame:
    """Report gold row counts, null and out-of-range averages, and min/max averages and timestamps per state."""
    avg_rating = col("average_star_rating")
    return gold.groupBy("state").agg(
        count("*").alias("gold_rows"),
        count_if(avg_rating.isNull()).alias("null_averages"),
        count_if(~avg_rating.between(MIN_RATING, MAX_RATING)).alias("out_of_range"),
        F.min(avg_rating).alias("min_average"),
        F.max(avg_rating).alias("max_average"),
        F.min("review_timestamp").alias("first_stamp"),
        F.max("review_timestamp").alias("last_stamp"),
    )


def cast_failures(raw_reviews: DataFrame) -> DataFrame:
    """Count occurrences of each non-null raw rating, vote or date value that casts to null."""
    cast_checks = [
        struct(
            lit(field.name).alias("field_name"),
            col(field.name).alias("raw_value"),
            cast_text(col(field.name), field.dataType).isNull().alias("lost"),
        )
        for field in REVIEW
        if field.dataType != TEXT
    ]
    failures = raw_reviews.select(inline(array(*cast_checks))).filter(
        "lost AND raw_value IS NOT NULL"
    )
    return failures.groupBy("field_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def bronze_rule_failures(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the bronze reviews that fail each data quality rule. A row may fail multiple rules."""
    row_rules = {
        "missing_id": all_non_empty("review_id", "customer_id", "product_id"),
        "bad_rating": has_valid_rating(),
        "bad_votes": col("helpful_votes").between(0, col("total_votes")),
        "bad_flag": col("vine").isin("Y", "N")
        & col("verified_purchase").isin("Y", "N"),
        "bad_date": col("purchase_date") <= utc_date(col("review_timestamp")),
    }
    failure_counts = [
        count_if(~condition.eqNullSafe(True)).alias(rule)
        for rule, condition in row_rules.items()
    ]
    counts = reviews.agg(count("*").alias("checked_rows"), *failure_counts)

    def count_by(column: str) -> DataFrame:
        return reviews.filter(all_non_empty(column)).groupBy(column).count()

    known_customers = customers.select("customer_id").distinct()
    failing_ids = {
        "repeated_review_id": count_by("review_id").filter(col("count") > 1),
        "unknown_customer": count_by("customer_id").join(
            known_customers, "customer_id", "left_anti"
        ),
    }
    for rule, ids in failing_ids.items():
        counts = counts.withColumn(
            rule, coalesce(ids.agg(F.sum("count")).scalar(), lit(0))
        )
    results = counts.unpivot(
        "checked_rows", [*row_rules, *failing_ids], "rule_name", "failed_rows"
    )
    return results.select("rule_name", "failed_rows", "checked_rows")


def reconcile_layers(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile bronze and silver row counts per ingestion date, accounting for dropped rows and join fan-out.

    Both sides are pre-aggregated by customer to avoid join skew.
    """
    verified_customer = when(is_verified(), col("customer_id")).alias("customer_id")
    ingest_date = utc_date(col("review_timestamp")).alias("ingest_date")
    review_counts = reviews.groupBy(
        ingest_date, is_verified().alias("verified"), verified_customer
    ).count()
    customer_counts = customers.groupBy("customer_id").agg(count("*").alias("listings"))

    row_count = col("count")
    verified = col("verified")
    match_count = coalesce("listings", lit(0))
    return (
        review_counts.join(customer_counts, "customer_id", "left")
        .groupBy("ingest_date")
        .agg(
            F.sum(row_count).alias("bronze_rows"),
            F.sum(when(~verified, row_count).otherwise(0)).alias("unverified_rows"),
            F.sum(when(verified & (match_count == 0), row_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.sum(row_count * greatest(match_count - 1, lit(0))).alias("extra_rows"),
            F.sum(row_count * match_count).alias("silver_rows"),
        )
    )


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report size, offset gaps, null values and out-of-order timestamps per topic partition."""
    partition_cols = ["topic", "msg_partition"]
    sizes = records.select(
        *partition_cols,
        "msg_offset",
        "msg_timestamp",
        octet_length("msg_value").alias("bytes")
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    record_count = count("*")
    return (
        add_preceding_aggregate(
            sizes, "max", "msg_timestamp", partition_cols, "msg_offset", levels=3
        )
        .groupBy(*partition_cols)
        .agg(
            record_count.alias("record_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (record_count - 1)).alias("missing_offsets"),
            count_if(col("bytes").isNull()).alias("null_values"),
            coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
            count_if(col("msg_timestamp") < col("earlier")).alias("out_of_order"),
        )
    )
