"""Graph analytics over customers, products and parent products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import has_valid_rating
from review_lakehouse.operators.bipartite import BipartiteGraph
from review_lakehouse.operators.components import connected_components
from review_lakehouse.operators.cooccurrence import top_cooccurring_items
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize


def review_links(reviews: DataFrame) -> DataFrame:
    """Materialize the distinct customer-product edges."""
    valid_reviews = reviews.filter(all_non_empty("customer_id", "product_id"))
    return materialize(
        valid_reviews.select("customer_id", "product_id").distinct(), "links"
    )


def co_reviewed_products(
    reviews: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each product's top ``k`` co-reviewed products by shared reviewers. No customer is excluded."""
    top_pairs = top_cooccurring_items(review_links(reviews), k, min_shared)
    return top_pairs.toDF("product_id", "place", "other_product_id", "shared_reviewers")


def product_families(reviews: DataFrame) -> DataFrame:
    """Group products transitively linked by shared parents into families, keyed by their lowest product id.

    Only a product that changed parent can link two parents, so connected components runs on the small
    parent graph, and each product is assigned to the component of its lowest parent id.
    """
    parent = when(all_non_empty("product_parent"), col("product_parent")).alias(
        "parent"
    )
    pairs = materialize(
        reviews.filter(all_non_empty("product_id"))
        .select("product_id", parent)
        .distinct(),
        "parents",
    )
    products = pairs.groupBy("product_id").agg(F.min("parent").alias("node"))
    components = connected_components(
        lookup_join(pairs, products, ["product_id"]).select("parent", "node")
    )

    assignments = lookup_join(products, components, ["node"], "left")
    assignments = materialize(
        assignments.select("product_id", coalesce("root", "node").alias("root")),
        "placed",
    )
    families = assignments.groupBy("root").agg(
        F.min("product_id").alias("lowest"), count("*").alias("members")
    )
    # A product with no parent has a null join key, so it matches nothing and becomes a singleton family.
    return lookup_join(assignments, families, ["root"], "left").select(
        "product_id",
        coalesce("lowest", "product_id").alias("family_id"),
        coalesce("members", lit(1)).alias("family_size"),
    )


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Compute each product's rating adjusted for reviewer bias.

    A rating is modelled as the global mean plus a product bias plus a customer bias, fitted by alternating
    least squares. ``shrinkage`` regularises each bias as if that many neutral ratings were added.
    """
    valid_reviews = reviews.filter(
        has_valid_rating() & all_non_empty("customer_id", "product_id")
    )
    edges = valid_reviews.groupBy("customer_id", "product_id").agg(
        count("*").alias("ratings"), F.sum("star_rating").alias("rating_sum")
    )
    edges = materialize(edges, "ratings")
    rating_count = F.sum("ratings")
    rating_sum = F.sum("rating_sum")
    global_mean = edges.agg(rating_sum / rating_count).first()[0] or 0.0

    residual = col("rating_sum") - col("ratings") * (global_mean + col("bias"))
    bias = (F.sum(residual) / (rating_count + shrinkage)).alias("bias")
    agg_exprs = [
        rating_count.alias("rating_count"),
        (rating_sum / rating_count).alias("average_star_rating"),
        bias,
    ]

    # All customer biases start at zero, so the first iteration needs no join.
    products = materialize(
        edges.withColumn("bias", lit(0.0)).groupBy("product_id").agg(*agg_exprs),
        "biases",
    )
    with BipartiteGraph(edges, "customer_id", "product_id") as graph:
        for _ in range(iterations - 1):
            product_biases = products.select("product_id", "bias")
            customer_biases = (
                graph.attach(product_biases, "product_id")
                .groupBy("customer_id")
                .agg(bias)
            )
            updated_products = (
                graph.attach(customer_biases, "customer_id")
                .groupBy("product_id")
                .agg(*agg_exprs)
            )
            products = materialize(updated_products, "biases", replacing=products)
    return products.withColumn("adjusted_rating", global_mean + col("bias")).drop(
        "bias"
    )


def product_influence(
    reviews: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank using a product-to-reviewer-to-product random walk."""
    edges = review_links(reviews)
    reviewer_count = count("*").alias("reviewer_count")
    products = materialize(edges.groupBy("product_id").agg(reviewer_count), "influence")
    uniform_rank = 1 / max(products.count(), 1)
    influence = ((1 - damping) * uniform_rank + damping * F.sum("share")).alias(
        "influence"
    )

    products = products.withColumn("influence", lit(uniform_rank))
    with BipartiteGraph(edges, "customer_id", "product_id") as graph:
        for _ in range(iterations):
            contribs = products.select(
                "product_id", (col("influence") / col("reviewer_count")).alias("share")
            )
            customers = (
                graph.attach(contribs, "product_id")
                .groupBy("customer_id")
                .agg(avg("share").alias("share"))
            )
            new_ranks = (
                graph.attach(customers, "customer_id")
                .groupBy("product_id")
                .agg(reviewer_count, influence)
            )
            products = materialize(new_ranks, "influence", replacing=products)
    return products
