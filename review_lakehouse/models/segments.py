"""Behavioural segmentation of reviewers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, get, lit, log, stddev_pop

from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import has_valid_rating, is_verified
from review_lakehouse.sources.storage import materialize

_MIN_STDDEV = 1e-12


def segment_reviewers(
    reviews: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means on review count, average rating and share of verified reviews.

    The count is log-transformed, and all three features are standardised. Many customers have identical
    features, so the model is fitted to the distinct points, weighted by frequency. Segments are
    numbered from the lowest average rating to the highest.
    """
    customers = (
        reviews.filter(has_valid_rating() & all_non_empty("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("review_count"),
            avg("star_rating").alias("average_star_rating"),
            avg(is_verified().cast("int")).alias("verified_share"),
        )
    )
    customers = materialize(customers, "habits")
    features = [log("review_count"), col("average_star_rating"), col("verified_share")]
    means, stddevs = customers.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if means[0] is None:
        return customers.withColumn("segment_no", lit(0))

    scaled = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    feature_vector = array_to_vector(array(*scaled)).alias("features")
    weighted_points = (
        customers.groupBy(*customers.columns[1:])
        .count()
        .select(feature_vector, "count")
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", tol=1e-3, solver="row"
    ).fit(weighted_points)

    by_rating = sorted(
        range(len(model.clusterCenters())),
        key=lambda cluster: model.clusterCenters()[cluster][1],
    )
    cluster_to_segment = lit(
        [by_rating.index(cluster) for cluster in range(len(by_rating))]
    )
    predictions = model.transform(customers.select("*", feature_vector))
    return predictions.select(
        *customers.columns, get(cluster_to_segment, "prediction").alias("segment_no")
    )
