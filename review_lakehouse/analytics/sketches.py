"""Aggregations based on compact sketches and histograms, each built in a single scan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
    year,
)

from review_lakehouse.operators.ranking import add_preceding_aggregate
from review_lakehouse.sources.storage import materialize

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MAX_ITEMS_TRACKED = 10_000
_MERGE_TASKS = 256


def reviewer_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of reviewers per state and purchase year, which can be stored for later queries."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch")
    return silver.groupBy("state", year("purchase_date").alias("purchase_year")).agg(
        sketch
    )


def distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per state and year, and per state across all years, using only the sketches."""
    grouped = sketches.groupingSets(
        [["state", "purchase_year"], ["state"]], "state", "purchase_year"
    )
    estimates = grouped.agg(
        (grouping("purchase_year") == 1).alias("all_years"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reviewers"),
    )
    return estimates.select("state", "all_years", "purchase_year", "approx_reviewers")


def vote_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of helpful votes per category.

    Uses a histogram. Vote counts have low cardinality, so the histogram is smaller than a quantile
    sketch, merges on all cores rather than in one task per category, and is exact.
    """
    with_votes = reviews.filter(col("helpful_votes").isNotNull())
    histogram = materialize(
        with_votes.groupBy("product_category", "helpful_votes").count(), "histogram"
    )
    totals = histogram.groupBy(col("product_category").alias("category")).agg(
        F.sum("count").alias("review_count")
    )
    bins = add_preceding_aggregate(
        histogram, "sum", "count", ["product_category"], "helpful_votes"
    )
    bins = bins.join(totals, col("product_category").eqNullSafe(col("category")))

    preceding_count = coalesce("earlier", lit(0))
    rank = greatest(ceil(col("review_count") * col("percentile_no") / 100), lit(1))
    return (
        bins.withColumn("percentile_no", explode(lit(list(percentiles))))
        .filter(rank.between(preceding_count + 1, preceding_count + col("count")))
        .select(
            "product_category",
            "percentile_no",
            "review_count",
            col("helpful_votes").alias("approx_votes"),
        )
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("product_id", "customer_id"),
    share: float = 0.005,
) -> DataFrame:
    """Find the non-null values of string columns that occur in at least ``share`` of rows, with estimated counts.

    The frequent-items sketch's error is under 0.035% of the row count, and the threshold is lowered by that
    much to avoid false negatives. Sketches are merged in two stages, so no task receives one from every
    input partition.
    """
    error_bound = 3.5 / _MAX_ITEMS_TRACKED
    if share <= 3 * error_bound:
        raise ValueError(
            f"share must be above {3 * error_bound:.2%} to stand out from the sketch's error"
        )
    k = math.ceil(1 / (share - 2 * error_bound))
    values = df.unpivot([], list(columns), "field_name", "value")
    partial = (
        values.withColumn("part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("field_name", "part")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {k})"
    merged = partial.groupBy("field_name").agg(
        F.sum("rows").alias("rows"), expr(top_k_expr).alias("top")
    )
    return (
        merged.select("field_name", "rows", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("count") >= (share - error_bound) * col("rows"))
        )
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("approx_count"),
        )
    )
