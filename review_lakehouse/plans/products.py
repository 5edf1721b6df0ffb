"""Product analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.analytics import network, products
from review_lakehouse.plans.dataset import Dataset

_CUSTOMER_PRODUCT_EDGES = "SELECT DISTINCT customer_id, product_id FROM bronze_reviews WHERE customer_id <> '' AND product_id <> ''"


def product_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's review and reviewer counts, rating metrics, most helpful review and peak date."""
    return products.product_scorecard(Dataset(spark, sf_dir).reviews())


PRODUCT_SCORECARD_SQL = """
    SELECT product_id, count(*) AS review_count, count(DISTINCT nullif(customer_id, '')) AS reviewer_count,
        count(*) FILTER (star_rating = 5) AS five_star_count, avg(star_rating) AS average_star_rating,
        first(review_id ORDER BY helpful_votes DESC NULLS LAST, review_id NULLS LAST) AS most_helpful_review_id,
        max(helpful_votes) AS most_helpful_votes,
        first(purchase_date ORDER BY on_that_date DESC, purchase_date) AS busiest_date
    FROM (
        SELECT *, count(purchase_date) OVER (PARTITION BY product_id, purchase_date) AS on_that_date
        FROM bronze_reviews WHERE product_id <> '')
    GROUP BY 1"""


def product_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's average rating by purchase month, with running and previous-month averages."""
    return products.product_monthly_trend(Dataset(spark, sf_dir).reviews())


PRODUCT_MONTHLY_TREND_SQL = """
    WITH months AS (
        SELECT product_id, date_trunc('month', purchase_date)::DATE AS month_start,
            count(*) AS n, sum(star_rating) AS total
        FROM bronze_reviews WHERE product_id <> '' AND purchase_date IS NOT NULL AND star_rating BETWEEN 1 AND 5
        GROUP BY ALL)
    SELECT m.product_id, m.month_start, m.n AS rating_count, m.total / m.n AS average_star_rating,
        sum(m.total) OVER so_far / sum(m.n) OVER so_far AS running_average, p.total / p.n AS previous_average
    FROM months m
    LEFT JOIN months p ON p.product_id = m.product_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
    WINDOW so_far AS (PARTITION BY m.product_id ORDER BY m.month_start)"""


def one_star_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dates when a product's one-star review count is at least five and exceeds its prior 28-day total."""
    return products.one_star_bursts(Dataset(spark, sf_dir).reviews())


ONE_STAR_BURSTS_SQL = """
    WITH ones AS (FROM bronze_reviews WHERE star_rating = 1 AND product_id <> '' AND purchase_date IS NOT NULL),
    days AS (
        SELECT product_id, purchase_date, count(*) AS one_star_count,
            count(*) FILTER (verified_purchase IS DISTINCT FROM 'Y') AS unverified_count
        FROM ones GROUP BY ALL HAVING count(*) >= 5),
    compared AS (
        SELECT product_id, purchase_date, one_star_count,
            (SELECT count(*) FROM ones o
                WHERE o.product_id = d.product_id AND d.purchase_date - o.purchase_date BETWEEN 1 AND 28
            ) AS prior_count,
            unverified_count
        FROM days d)
    SELECT * FROM compared WHERE one_star_count > prior_count"""


def co_reviewed_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's top five co-reviewed products by shared reviewer count (minimum two)."""
    return network.co_reviewed_products(Dataset(spark, sf_dir).reviews())


CO_REVIEWED_PRODUCTS_SQL = f"""
    WITH links AS ({_CUSTOMER_PRODUCT_EDGES})
    SELECT a.product_id,
        (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER AS place,
        b.product_id AS other_product_id, count(*) AS shared_reviewers
    FROM links a JOIN links b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 2 QUALIFY place <= 5"""


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group products into families: the connected components of all historical product-parent edges."""
    return network.product_families(Dataset(spark, sf_dir).reviews())


PRODUCT_FAMILIES_SQL = """
    WITH RECURSIVE pairs AS (SELECT DISTINCT product_id, product_parent FROM bronze_reviews WHERE product_id <> ''),
    siblings AS (
        SELECT DISTINCT a.product_id AS one, b.product_id AS other
        FROM pairs a JOIN pairs b USING (product_parent) WHERE product_parent <> ''),
    relatives(product_id, relative) AS (
        SELECT product_id, product_id FROM pairs
        UNION
        SELECT product_id, other FROM relatives JOIN siblings ON one = relative)
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM relatives GROUP BY 1"""


def bias_adjusted_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's raw average rating and its rating adjusted for reviewer bias."""
    return network.bias_adjusted_ratings(Dataset(spark, sf_dir).reviews())


_BIAS_ITERATION_CTES = ", ".join(
    f"""
    products_{iteration} AS MATERIALIZED (
        SELECT product_id, sum(star_rating - mean - bias) / (count(*) + 5) AS bias
        FROM rated JOIN customers_{iteration - 1} USING (customer_id) GROUP BY 1),
    customers_{iteration} AS MATERIALIZED (
        SELECT customer_id, sum(star_rating - mean - bias) / (count(*) + 5) AS bias
        FROM rated JOIN products_{iteration} USING (product_id) GROUP BY 1)"""
    for iteration in range(1, 11)
)
BIAS_ADJUSTED_RATINGS_SQL = f"""
    WITH rated AS MATERIALIZED (
        SELECT customer_id, product_id, star_rating, avg(star_rating) OVER () AS mean FROM bronze_reviews
        WHERE star_rating BETWEEN 1 AND 5 AND customer_id <> '' AND product_id <> ''),
    customers_0 AS (SELECT DISTINCT customer_id, 0 AS bias FROM rated), {_BIAS_ITERATION_CTES}
    SELECT product_id, count(*) AS rating_count, avg(star_rating) AS average_star_rating,
        any_value(mean + bias) AS adjusted_rating
    FROM rated JOIN products_10 USING (product_id) GROUP BY 1"""


def product_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's PageRank over the reviewer-product graph. The scores sum to 1."""
    return network.product_influence(Dataset(spark, sf_dir).reviews())


_INFLUENCE_ITERATION_CTES = ", ".join(
    f"""
    customers_{iteration} AS MATERIALIZED (
        SELECT customer_id, sum(influence / reviewer_count) / count(*) AS passed_on
        FROM links JOIN products_{iteration - 1} USING (product_id) GROUP BY 1),
    products_{iteration} AS MATERIALIZED (
        SELECT product_id, count(*) AS reviewer_count,
            0.15::DOUBLE / count(*) OVER () + 0.85 * sum(passed_on) AS influence
        FROM links JOIN customers_{iteration} USING (customer_id) GROUP BY 1)"""
    for iteration in range(1, 11)
)
PRODUCT_INFLUENCE_RANK_SQL = f"""
    WITH links AS MATERIALIZED ({_CUSTOMER_PRODUCT_EDGES}),
    products_0 AS (
        SELECT product_id, count(*) AS reviewer_count, 1 / count(*) OVER () AS influence FROM links GROUP BY 1),
    {_INFLUENCE_ITERATION_CTES}
    SELECT * FROM products_10"""
