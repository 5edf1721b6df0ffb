"""Linear models that predict a review's rating and its helpfulness."""

import warnings
from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    split,
    try_divide,
    when,
)

from review_lakehouse.functions.reviews import (
    MAX_RATING,
    MIN_RATING,
    has_valid_rating,
    is_free_sample,
    is_verified,
    plain_text,
)
from review_lakehouse.operators.sizing import TEXT_BYTES_PER_TASK, repartition_if_small
from review_lakehouse.sources.storage import materialize

MIN_VOTES_FOR_HELPFULNESS = 5

_NUM_HASH_FEATURES = 1 << 16


def _fit_and_predict(
    estimator: LinearRegression,
    train_df: DataFrame,
    scoring_df: DataFrame,
    lower: float,
    upper: float,
) -> DataFrame:
    """Fit a model and add ``prediction``, clipped to the bounds. Use their midpoint if there is no training data."""
    examples = materialize(train_df.select("label", "features"), "examples")
    if examples.isEmpty():
        return scoring_df.withColumn("prediction", lit((lower + upper) / 2))
    model = estimator.fit(examples)
    if model.summary.totalIterations >= estimator.getMaxIter():
        warnings.warn(
            f"the fit had not converged after {estimator.getMaxIter()} passes",
            RuntimeWarning,
            stacklevel=3,
        )
    predictions = model.transform(scoring_df)
    return predictions.withColumn(
        "prediction", least(greatest("prediction", lit(lower)), lit(upper))
    )


def _with_text_features(reviews: DataFrame) -> DataFrame:
    """Add L2-normalised binary bag-of-words features. Hashing avoids building and broadcasting a vocabulary."""
    tokens = repartition_if_small(reviews, TEXT_BYTES_PER_TASK).withColumn(
        "words", split(plain_text(), r"\P{L}+")
    )
    hashed = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="words", outputCol="set"
    ).transform(tokens)
    return Normalizer(inputCol="set", outputCol="features").transform(hashed)


def predict_ratings(
    reviews: DataFrame,
    train_cutoff: date,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Train on review text for purchases before ``train_cutoff`` and predict ratings for all other reviews.

    Predictions cover later reviews, so their rating can be compared with their text, and reviews with a
    missing or out-of-range rating. Training stops when the relative improvement in loss falls below
    ``tolerance``. A warning is emitted if it reaches ``max_passes`` iterations first.
    """
    reviews = reviews.select(
        "review_id", "purchase_date", "star_rating", "review_headline", "review_body"
    )
    is_train = ((col("purchase_date") < train_cutoff) & has_valid_rating()).eqNullSafe(
        True
    )
    train_df = _with_text_features(reviews.filter(is_train)).withColumn(
        "label", col("star_rating")
    )
    ridge = LinearRegression(
        solver="l-bfgs", regParam=0.1, tol=tolerance, maxIter=max_passes
    )
    predictions = _fit_and_predict(
        ridge,
        train_df,
        _with_text_features(reviews.filter(~is_train)),
        MIN_RATING,
        MAX_RATING,
    )
    return predictions.select(
        "review_id",
        "purchase_date",
        "star_rating",
        col("prediction").alias("predicted_rating"),
    )


def _helpfulness_features() -> dict[str, Column]:
    """Return the features that are available before a review receives any votes."""
    features = {
        f"stars_{n}": col("star_rating").eqNullSafe(n)
        for n in range(MIN_RATING, MAX_RATING + 1)
    }
    features |= {"verified": is_verified(), "free_sample": is_free_sample()}
    for text_col in ("review_headline", "review_body"):
        length = coalesce(F.length(text_col), lit(0))
        features |= {
            f"{text_col}_missing": length == 0,
            f"{text_col}_size": log1p(length),
        }
    return {name: value.cast("double") for name, value in features.items()}


def predict_helpfulness(reviews: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on purchases before ``train_cutoff`` and predict the helpful-vote ratio for later ones."""
    helpful = col("helpful_votes")
    total = col("total_votes")
    ratio = when(
        (total >= MIN_VOTES_FOR_HELPFULNESS) & helpful.between(0, total),
        try_divide(helpful, total),
    )
    features = _helpfulness_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    df = assembler.transform(reviews.withColumns({**features, "label": ratio}))

    before_cutoff = col("purchase_date") < train_cutoff
    ridge = LinearRegression(solver="normal", regParam=0.001)
    predictions = _fit_and_predict(
        ridge,
        df.filter(before_cutoff & ratio.isNotNull()),
        df.filter(~before_cutoff),
        0.0,
        1.0,
    )
    return predictions.select("review_id", "label", "prediction").toDF(
        "review_id", "actual_share", "predicted_share"
    )
