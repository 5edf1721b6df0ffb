"""Item-to-item recommendations based on review co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from review_lakehouse.analytics.network import review_links
from review_lakehouse.operators.cooccurrence import top_cooccurring_items
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import add_global_row_number, top_k_per_group
from review_lakehouse.sources.storage import materialize

# Added to a product's reviewer count, so that 2 co-occurrences out of 3 do not outrank 50 out of 100.
_SHRINKAGE = 10
_FALLBACKS_PER_ROW = 10_000


def recommend_products(
    reviews: DataFrame, count: int = 10, num_neighbours: int = 10, basket_size: int = 64
) -> DataFrame:
    """Return the top ``count`` products that each customer has not reviewed, or all if there are fewer.

    The model keeps each product's ``num_neighbours`` nearest neighbours by co-occurrence in :func:`baskets`.
    Each reviewed product adds to a neighbour's score the smoothed fraction of its baskets containing that
    neighbour. All other products score zero and popularity breaks ties, so the whole catalogue is ranked
    for each customer without a cross join.
    """
    interactions = review_links(reviews)
    popularity = interactions.groupBy("product_id").agg(F.count("*").alias("reviewers"))
    # Use each product's popularity rank as its ``item`` id from here on.
    ranked = add_global_row_number(
        popularity, [desc("reviewers"), "product_id"], popularity.columns
    )
    catalogue = materialize(ranked.withColumnRenamed("place", "item"), "catalogue")
    history = materialize(
        lookup_join(interactions, catalogue, ["product_id"]).select(
            "customer_id", "item"
        ),
        "history",
    )

    weighted_neighbour = struct(
        col("partner").alias("item"),
        (col("shared") / (col("reviewers") + _SHRINKAGE)).alias("weight"),
    )
    neighbours = top_cooccurring_items(
        baskets(history, basket_size), num_neighbours
    ).join(catalogue, "item")
    # Each collected list has at most ``num_neighbours`` entries.
    neighbour_lists = materialize(
        neighbours.groupBy("item").agg(collect_list(weighted_neighbour).alias("votes")),
        "neighbours",
    )

    candidates = lookup_join(history, neighbour_lists, ["item"]).select(
        "customer_id", inline("votes")
    )
    fallbacks = _popular_items(history, count, catalogue.count()).withColumn(
        "weight", lit(0.0)
    )
    # A weight of -inf excludes already reviewed products regardless of their other weights.
    exclusions = history.withColumn("weight", lit(float("-inf")))
    scores = (
        candidates.unionByName(fallbacks)
        .unionByName(exclusions)
        .groupBy("customer_id", "item")
        .agg(F.sum("weight").alias("score"))
        .filter(col("score") >= 0)
    )
    top_items = materialize(
        top_k_per_group(scores, ["customer_id"], [desc("score"), "item"], count), "best"
    )
    return lookup_join(top_items, catalogue, ["item"]).select(
        "customer_id", "place", "product_id"
    )


def baskets(history: DataFrame, width: int) -> DataFrame:
    """Assign each customer's items to one ``basket``, or hash them into several if there are more than ``width``.

    Every review is used, but each is paired with a bounded number of others, so the cost is linear in the
    number of reviews. This also intentionally down-weights co-occurrences from customers with many reviews.
    """
    basket_counts = history.groupBy("customer_id").agg(
        ceil(F.count("*") / width).alias("baskets")
    )
    with_counts = lookup_join(
        history,
        materialize(basket_counts.filter("baskets > 1"), "wide-accounts"),
        ["customer_id"],
        "left",
    )
    salt = coalesce(pmod(xxhash64("customer_id", "item"), col("baskets")), lit(0))
    return materialize(
        with_counts.select(concat_ws("/", "customer_id", salt).alias("basket"), "item"),
        "baskets",
    )


def _popular_items(history: DataFrame, count: int, catalogue_size: int) -> DataFrame:
    """Return the ``n + count`` most popular items for each customer with ``n`` reviewed items.

    At least ``count`` of them are unreviewed, provided the catalogue is large enough.
    """
    max_ranks = history.groupBy("customer_id").agg(
        least(F.count("*") + count, lit(catalogue_size)).alias("last")
    )
    # Generate long lists in chunks across tasks to avoid skew from customers with many reviews.
    chunk_starts = sequence(lit(1), "last", lit(_FALLBACKS_PER_ROW))
    chunks = max_ranks.withColumn("start", explode(chunk_starts)).repartition(
        "customer_id", "start"
    )
    items = sequence("start", least(col("start") + _FALLBACKS_PER_ROW - 1, "last"))
    return chunks.select("customer_id", explode(items).alias("item"))
