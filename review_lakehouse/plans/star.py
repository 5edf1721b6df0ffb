"""Queries that build and read the star schema."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.layers import star
from review_lakehouse.plans import sql
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.sources.tables import write_table

_PRODUCT_COLUMNS = ", ".join(star.PRODUCT_ATTRIBUTES)


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the customer dimension, with one row per customer who has a silver review."""
    dataset = Dataset(spark, sf_dir)
    return write_table(
        star.dim_customer(dataset.silver_by_customer()),
        dataset.lake.gold("dim_customer"),
    )


DIM_CUSTOMER_SQL = f"""
    SELECT customer_id, {sql.ATTRIBUTE_COLUMNS}
    FROM {sql.greatest(sql.SILVER, "customer_id", sql.ATTRIBUTE_COLUMNS)}"""


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the product dimension, with each product's latest parent, title and category."""
    dataset = Dataset(spark, sf_dir)
    return write_table(
        star.dim_product(dataset.silver()), dataset.lake.gold("dim_product")
    )


DIM_PRODUCT_SQL = f"""
    SELECT product_id, {_PRODUCT_COLUMNS}
    FROM {sql.greatest(sql.SILVER, "product_id", f"review_timestamp, {_PRODUCT_COLUMNS}")}
    WHERE product_id IS NOT NULL"""


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the purchase date dimension."""
    dataset = Dataset(spark, sf_dir)
    return write_table(star.dim_date(dataset.silver()), dataset.lake.gold("dim_date"))


DIM_DATE_SQL = f"""
    SELECT DISTINCT purchase_date,
        year(purchase_date)::INTEGER AS purchase_year, quarter(purchase_date)::INTEGER AS purchase_quarter,
        month(purchase_date)::INTEGER AS purchase_month, day(purchase_date)::INTEGER AS purchase_day
    FROM {sql.SILVER} WHERE purchase_date IS NOT NULL"""


def star_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the additive fact table at customer, product and purchase date grain."""
    dataset = Dataset(spark, sf_dir)
    return write_table(
        star.star_fact(dataset.silver_by_customer()), dataset.lake.gold("star_fact")
    )


STAR_FACT_SQL = f"""
    SELECT customer_id, product_id, purchase_date, count(*) AS review_count, count(star_rating) AS rating_count,
        sum(star_rating)::BIGINT AS rating_sum
    FROM {sql.SILVER} GROUP BY ALL"""


def _build_stored_star(dataset: Dataset) -> star.Star:
    return star.build_star(
        dataset.spark,
        dataset.store_silver(*star.SOURCE_COLUMNS),
        dataset.lake.gold("star"),
    )


def star_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the reporting dataset by joining the stored fact table to its three stored dimensions."""
    return _build_stored_star(Dataset(spark, sf_dir)).reporting_dataset()


STAR_JOIN_SQL = f"""
    SELECT * FROM ({STAR_FACT_SQL})
    LEFT JOIN ({DIM_CUSTOMER_SQL}) USING (customer_id)
    LEFT JOIN ({DIM_PRODUCT_SQL}) USING (product_id)
    LEFT JOIN ({DIM_DATE_SQL}) USING (purchase_date)"""


def dashboard_subtotals_from_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return review counts and average ratings from the stored star schema, cubed by year, gender and state."""
    return _build_stored_star(Dataset(spark, sf_dir)).subtotals()


DASHBOARD_SUBTOTALS_FROM_STAR_SQL = f"""
    SELECT grouping(purchase_year, gender, state)::INTEGER AS rolled_up, purchase_year, gender, state,
        count(*) AS total_reviews, avg(star_rating) AS average_star_rating
    FROM (SELECT customer_id, star_rating, year(purchase_date)::INTEGER AS purchase_year FROM {sql.SILVER})
    JOIN ({DIM_CUSTOMER_SQL}) USING (customer_id)
    GROUP BY CUBE (purchase_year, gender, state) HAVING count(*) > 0"""


def dim_product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's parent, title and category."""
    dataset = Dataset(spark, sf_dir)
    return write_table(
        star.dim_product_history(dataset.reviews()),
        dataset.lake.gold("dim_product_history"),
    )


_REVIEWS_WITH_PRODUCT_ATTRIBUTES = """(
    FROM bronze_reviews
    WHERE product_id <> '' AND product_parent <> '' AND product_title <> '' AND product_category <> '')"""
DIM_PRODUCT_HISTORY_SQL = f"""
    WITH changes AS (
        FROM {sql.greatest(_REVIEWS_WITH_PRODUCT_ATTRIBUTES, "product_id, review_timestamp", _PRODUCT_COLUMNS)}
        QUALIFY [{_PRODUCT_COLUMNS}] IS DISTINCT FROM
            lag([{_PRODUCT_COLUMNS}]) OVER (PARTITION BY product_id ORDER BY review_timestamp))
    SELECT product_id, (row_number() OVER in_order)::INTEGER AS version_no, {_PRODUCT_COLUMNS},
        review_timestamp AS valid_from, lead(review_timestamp) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY product_id ORDER BY review_timestamp)"""
