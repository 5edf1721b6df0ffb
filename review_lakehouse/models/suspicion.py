"""Detect signals of fake or coordinated reviews in the silver layer."""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from review_lakehouse.analytics.products import rating_bursts
from review_lakehouse.functions.fields import all_non_empty
from review_lakehouse.functions.reviews import (
    MAX_RATING,
    MIN_RATING,
    has_valid_rating,
    is_verified,
)
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import max_row_per_key
from review_lakehouse.operators.sizing import TEXT_BYTES_PER_TASK, repartition_if_small
from review_lakehouse.sources.storage import materialize

# Signal name -> (maximum score from this signal alone, excess count that yields half of that score).
SIGNALS = {
    "copied_text": (0.9, 1),
    "rating_burst": (0.8, 2),
    "repeated_product": (0.7, 2),
    "same_day": (0.5, 2),
    "against_consensus": (0.4, 2),
}
SHARED_IDENTITY_WEIGHT = 0.3

_REPEAT_SIGNAL_COLUMNS = {"repeated_product": "product_id", "same_day": "purchase_date"}
_CONSENSUS_DEVIATION_STARS = 2.5
_MIN_CONSENSUS_RATINGS = 5
_MIN_BURST_SIZE = 4
# Words are not independent, so a text's summed word surprisal is discounted by this factor.
_WORD_INDEPENDENCE = 0.5


def suspicious_reviewers(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Score every account with a silver review from 0 to 1, and count its reviews that trigger each signal.

    * ``copied_text``: another account posted the same body, ignoring case and whitespace, and the match is
      unlikely to be chance: the words are too rare, or the copies are too concentrated on this product.
    * ``rating_burst``: the review is part of a one-day burst of one- or five-star ratings on its product.
    * ``repeated_product``: the account had already reviewed the product.
    * ``same_day``: the account had already reviewed a purchase with the same date.
    * ``against_consensus``: the rating is far from the product's mean.

    Active accounts occasionally trigger all of these, so only the excess over the expected count for an
    account of that size is scored. ``shared_identity`` flags accounts that share a name, birth date, city and
    state with another. Signals are combined with a noisy-OR, and ``main_sign`` names the strongest. Resubmitted
    reviews are deduplicated. The score ranks accounts for manual investigation; it is not a probability.
    """
    latest = materialize(_latest_versions(reviews), "latest-reviews")
    counts = materialize(
        _count_signals(latest, _find_copied_texts(reviews, latest)), "signs"
    )
    accounts = _with_expected_counts(counts, latest).join(
        _flag_shared_identities(customers), "customer_id"
    )

    scores = {
        "shared_identity": SHARED_IDENTITY_WEIGHT
        * col("shared_identity").cast("double")
    }
    for signal, (weight, half_saturation) in SIGNALS.items():
        excess = greatest(col(f"{signal}_count") - col(signal), lit(0))
        scores[signal] = weight * excess / (excess + half_saturation + 2 * col(signal))
    benign_score = reduce(mul, (1 - score for score in scores.values()))
    named_scores = [
        struct(score.alias("part"), lit(signal).alias("sign"))
        for signal, score in scores.items()
    ]
    strongest = greatest(*named_scores)
    return accounts.withColumns(
        {
            "suspicion_score": 1 - benign_score,
            "main_sign": when(strongest["part"] > 0, strongest["sign"]),
        }
    ).drop(*SIGNALS)


def _body_hash() -> Column:
    """Hash the review body, ignoring case and whitespace. Return null for a blank body."""
    return when(
        col("review_body").rlike(r"\S"),
        xxhash64(regexp_replace(lower("review_body"), r"\s+", "")),
    )


def _latest_versions(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, preferring the latest verified version. Keep only the scoring columns and a body hash."""
    # Fall back to product and purchase date as the key when the review id is missing.
    fallback_key = array("product_id", col("purchase_date").cast("string"))
    projected = reviews.filter(all_non_empty("customer_id")).select(
        "customer_id",
        when(all_non_empty("review_id"), array("review_id"))
        .otherwise(fallback_key)
        .alias("review"),
        is_verified().alias("verified"),
        "review_timestamp",
        when(all_non_empty("product_id"), col("product_id")).alias("product_id"),
        when(has_valid_rating(), col("star_rating")).alias("star_rating"),
        "purchase_date",
        "verified_purchase",
        _body_hash().alias("body_hash"),
    )
    keys = ["customer_id", "review"]
    return max_row_per_key(projected, keys, projected.drop(*keys).columns).drop(
        "review", "verified", "review_timestamp"
    )


def _find_copied_texts(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the (``body_hash``, ``product_id``) pairs whose duplicate text is unlikely to be coincidental.

    Surprisal is negative log probability. Among n reviews, chance explains two matching texts up to a
    surprisal of about 2 ln n, and a common text concentrating on one product up to about ln n.
    """
    total = latest.count() + 1
    posts = materialize(
        latest.dropna(subset="body_hash")[
            "body_hash", "product_id", "customer_id"
        ].distinct(),
        "posts",
    )
    is_multi_account = (
        F.min(xxhash64("customer_id")) != F.max(xxhash64("customer_id"))
    ).alias("by_several")
    body_stats = posts.groupBy("body_hash").agg(
        count("*").alias("posts"), is_multi_account
    )
    duplicates = materialize(
        body_stats.filter("by_several").drop("by_several"), "shared"
    )
    duplicates = materialize(
        duplicates.join(
            _text_surprisal(reviews, duplicates, total), "body_hash", "left"
        ),
        "shared",
    )

    copies = lookup_join(posts, duplicates, ["body_hash"]).groupBy(
        *duplicates.columns, "product_id"
    )
    product_shares = latest.groupBy("product_id").agg(
        (count("*") / total).alias("share")
    )
    copies = materialize(copies.agg(count("*").alias("here")), "copies")
    copies = lookup_join(
        copies, materialize(product_shares, "product-shares"), ["product_id"], "left"
    )
    # Poisson deviance of this product's copies beyond the first, against the count expected from its review share.
    observed = col("here") - 1
    expected = (col("posts") - 1) * col("share")
    deviance = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    )
    is_anomalous = (col("wording") > 2 * math.log(total)) | (deviance > math.log(total))
    return copies.filter(is_anomalous).select(
        "body_hash", "product_id", lit(True).alias("copied")
    )


def _text_surprisal(
    reviews: DataFrame, body_hashes: DataFrame, total: int
) -> DataFrame:
    """Compute the surprisal (``wording``) of each text in ``body_hashes`` from its words' document frequencies."""
    tokens = regexp_extract_all(lower("review_body"), lit(r"[\p{L}\p{N}]+"), 0)
    texts = repartition_if_small(reviews.select("review_body"), TEXT_BYTES_PER_TASK)
    doc_frequencies = (
        texts.select(explode(array_distinct(tokens)).alias("word"))
        .groupBy("word")
        .count()
    )
    matched_texts = texts.withColumn("body_hash", _body_hash()).join(
        body_hashes, "body_hash", "left_semi"
    )
    distinct_texts = matched_texts.groupBy("body_hash").agg(
        F.min("review_body").alias("review_body")
    )
    words = materialize(
        distinct_texts.select("body_hash", explode(tokens).alias("word")), "words"
    )
    words = lookup_join(words, materialize(doc_frequencies, "word-usage"), ["word"])
    return words.groupBy("body_hash").agg(
        (_WORD_INDEPENDENCE * F.sum(log(total / col("count")))).alias("wording")
    )


def _count_signals(latest: DataFrame, copied_texts: DataFrame) -> DataFrame:
    """Count each signal over an account's verified reviews, using patterns detected across all reviews."""
    extreme_ratings = latest.filter(col("star_rating").isin(MIN_RATING, MAX_RATING))
    consensus = (
        latest.groupBy("product_id")
        .agg(
            avg("star_rating").alias("consensus"), count("star_rating").alias("ratings")
        )
        .filter(col("ratings") >= _MIN_CONSENSUS_RATINGS)
    )
    lookups = (
        (copied_texts, ["body_hash", "product_id"]),
        (
            rating_bursts(extreme_ratings, _MIN_BURST_SIZE),
            ["product_id", "star_rating", "purchase_date"],
        ),
        (consensus, ["product_id"]),
    )
    enriched = latest.filter(is_verified())
    for lookup, join_keys in lookups:
        enriched = lookup_join(
            enriched,
            materialize(lookup, "pattern"),
            join_keys,
            "left",
            keys_from=latest,
        )

    is_outlier = (
        F.abs(col("star_rating") - col("consensus")) >= _CONSENSUS_DEVIATION_STARS
    )
    counts = enriched.groupBy("customer_id").agg(
        count("*").alias("review_count"),
        count("copied").alias("copied_text_count"),
        count("burst_count").alias("rating_burst_count"),
        count_if(is_outlier).alias("against_consensus_count"),
    )
    for signal, column in _REPEAT_SIGNAL_COLUMNS.items():
        repeats = (count(column) - count_distinct(column)).alias(f"{signal}_count")
        counts = counts.join(
            latest.filter(is_verified()).groupBy("customer_id").agg(repeats),
            "customer_id",
        )
    return counts


def _with_expected_counts(counts: DataFrame, latest: DataFrame) -> DataFrame:
    """Add a column named after each signal with its expected count if the account's reviews were sampled at random.

    Legitimate customers have preferences and shop in bursts, so they repeat products and dates more often
    than that. For those signals, the rate among other accounts of similar size is used when it is higher.
    """
    n = col("review_count")
    count_cols = [
        "review_count",
        *(f"{signal}_count" for signal in _REPEAT_SIGNAL_COLUMNS),
    ]
    rates = (
        counts.agg(
            *((F.sum(f"{signal}_count") / F.sum(n)).alias(signal) for signal in SIGNALS)
        )
        .fillna(0)
        .first()
    )
    baseline = {signal: n * rates[signal] for signal in SIGNALS}
    baseline |= {
        signal: _expected_repeats(latest, column, n)
        for signal, column in _REPEAT_SIGNAL_COLUMNS.items()
    }

    def peer_baseline(signal: str) -> Column:
        peer_signal_count = col(f"peers.{signal}_count") - col(f"{signal}_count")
        return n * try_divide(peer_signal_count, col("peers.review_count") - n)

    # Bucket accounts by review count, with two buckets per power of two.
    bucketed = counts.withColumn("size_class", floor(2 * log2(n)))
    peers = bucketed.groupBy("size_class").agg(
        struct(*(F.sum(c).alias(c) for c in count_cols)).alias("peers")
    )
    expected = baseline | {
        signal: greatest(baseline[signal], peer_baseline(signal))
        for signal in _REPEAT_SIGNAL_COLUMNS
    }
    return (
        bucketed.join(broadcast(peers), "size_class")
        .withColumns(expected)
        .drop("size_class", "peers")
    )


def _expected_repeats(latest: DataFrame, column: str, n: Column) -> Column:
    """Estimate repeats in n draws as np - (1 - (1 - p)^n) per value of probability p, bucketed by log2 count."""
    value_counts = latest.dropna(subset=column).groupBy(column).count()
    buckets = (
        value_counts.groupBy(floor(log2("count")))
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    total = sum(num_reviews for _, _, num_reviews in buckets)
    probabilities = [
        (num_values, num_reviews / num_values / total)
        for _, num_values, num_reviews in sorted(buckets)
    ]
    repeats = sum(
        (num_values * (n * p - 1 + F.pow(1 - p, n)) for num_values, p in probabilities),
        lit(0.0),
    )
    return greatest(repeats, lit(0.0))


def _flag_shared_identities(customers: DataFrame) -> DataFrame:
    """Return one row per known account, flagging whether another account has identical personal details."""
    identity_cols = ["customer_name", "date_of_birth", "city", "state"]
    accounts = customers.filter(all_non_empty("customer_id"))
    shared_identities = (
        accounts.filter(all_non_empty(*identity_cols))
        .groupBy(*identity_cols)
        .agg(count_distinct("customer_id").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    joined = lookup_join(
        accounts, materialize(shared_identities, "identities"), identity_cols, "left"
    )
    return joined.groupBy("customer_id").agg(
        (count("accounts") > 0).alias("shared_identity")
    )
