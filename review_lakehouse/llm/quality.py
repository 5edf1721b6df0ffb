"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Trusted texts are the positives, and unlabelled texts are a mixture of positives and negatives. The
positive fraction, or class prior, is found by best-bin estimation (Garg et al., 2021). Given the prior,
the negative-class risk is the unlabelled risk minus the positives' contribution. That estimate is unbiased
but drops below zero when a model overfits, so the non-negative risk of Kiryo et al. (2017) is minimised.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when

from review_lakehouse.llm.expressions import sanitize_text, deterministic_uniform
from review_lakehouse.llm.text_profiles import (
    Profile,
    Vocabulary,
    WordUsage,
    profile_of,
)
from review_lakehouse.llm.workers import prepare_workers, iter_strings
from review_lakehouse.sources.storage import materialize

SAMPLE_ROWS = 10_000

_KNOT_QUANTILES = (0.01, 0.1, 0.5, 0.9, 0.99)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
# L2 regularisation strength, before dividing by the number of unlabelled texts.
_PENALTY = 0.8
# Failure probability of the sampling error bound in best-bin estimation.
_BIN_RISK = 0.1


@dataclass(frozen=True)
class Deviations:
    """Encodes each statistic as its scaled distance below and above several quantiles of the trusted texts."""

    knots: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, trusted: np.ndarray, unlabelled: np.ndarray) -> "Deviations":
        return cls(
            np.quantile(trusted, _KNOT_QUANTILES, axis=0),
            np.maximum(unlabelled.std(axis=0), 0.01),
        )

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with one row per text and a leading intercept column."""
        distances = np.tanh((statistics[:, None, :] - self.knots) / (2 * self.spread))
        median_idx = len(self.knots) // 2
        hinge_features = np.hstack(
            [-distances[:, : median_idx + 1], distances[:, median_idx:]]
        ).clip(min=0)
        return np.hstack(
            [np.ones((len(statistics), 1)), *hinge_features.swapaxes(0, 1)]
        )


@dataclass(frozen=True)
class Classifier:
    """Linear classifier on deviation features. ``prior`` is the fraction of unlabelled texts that are positive."""

    deviations: Deviations
    weights: np.ndarray
    prior: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return _sigmoid(self.deviations.features(statistics) @ self.weights).round(6)


@dataclass(frozen=True)
class QualityModel:
    vocabulary: Vocabulary
    classifier: Classifier

    @classmethod
    def of(
        cls,
        trusted: Sequence[Profile],
        unlabelled: Sequence[Profile],
        prior: float | None,
    ) -> "QualityModel":
        vocabulary = Vocabulary(WordUsage.of(trusted), WordUsage.of(unlabelled))
        return cls(
            vocabulary,
            fit_on_statistics(
                *map(vocabulary.statistics, (trusted, unlabelled)), prior
            ),
        )

    def scores(self, profiles: Sequence[Profile]) -> np.ndarray:
        return self.classifier.scores(self.vocabulary.statistics(profiles))


def sample_documents_by_id(
    documents: DataFrame, ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents for up to ``sample_rows`` of the ``ids``, using a broadcast join to avoid shuffling text."""
    (join_key,) = ids.columns
    return documents.join(
        broadcast(ids.orderBy(deterministic_uniform(join_key)).limit(sample_rows)),
        join_key,
        "left_semi",
    )


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Fit the model on a deterministic sample of at most ``sample_rows`` texts from each input.

    ``prior`` is estimated if not provided. Texts are deduplicated, and only the sampled profiles are
    collected to the driver. If either input is empty, nothing can be learned and the model scores 0.5.
    """
    prepare_workers(trusted.sparkSession)
    return QualityModel.of(
        *(
            _sampled_profiles(df, text_column, sample_rows)
            for df in (trusted, unlabelled)
        ),
        prior,
    )


def fit_on_statistics(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> Classifier:
    """Fit a classifier on two matrices with one row of statistics per text. Rows must be in random order."""
    if not len(trusted) or not len(unlabelled):
        zero_stats = np.zeros((1, trusted.shape[1]))
        deviations = Deviations.of(zero_stats, zero_stats)
        return Classifier(
            deviations, np.zeros_like(deviations.features(zero_stats)[0]), 0.5
        )
    deviations = Deviations.of(trusted, unlabelled)
    positives = deviations.features(trusted)
    mixture = deviations.features(unlabelled)
    prior = _estimate_prior(positives, mixture) if prior is None else prior
    return Classifier(deviations, _minimise_risk(positives, mixture, prior), prior)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5).

    A text that is null or has no letters or digits scores 0. No shuffle is required.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.scores([profile_of(text) for text in iter_strings(texts)])
        )

    score = when(
        sanitize_text(text_column).rlike(r"[\p{L}\p{N}]"),
        score_udf(sanitize_text(text_column)),
    ).otherwise(0.0)
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _sampled_profiles(
    documents: DataFrame, text_column: str, sample_rows: int
) -> list[Profile]:
    @arrow_udf("identity bigint, form array<double>, words binary")
    def profile_udf(texts: pa.Array) -> pa.Array:
        rows = [
            (identity, form, words.tobytes())
            for identity, form, words in map(profile_of, iter_strings(texts))
        ]
        fields = {
            "identity": pa.int64(),
            "form": pa.list_(pa.float64()),
            "words": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    texts = documents.select(sanitize_text(text_column).alias("text")).withColumn(
        "draw", deterministic_uniform("text")
    )
    profiles = texts.filter(col("draw") * documents.count() < sample_rows).select(
        "draw", profile_udf("text").alias("profile")
    )
    profiles = materialize(profiles.dropDuplicates(["draw"]), "quality-sample")
    cutoff = (
        profiles.select("draw")
        .orderBy("draw")
        .limit(sample_rows)
        .agg(F.max("draw"))
        .scalar()
    )
    sample = sorted(profiles.filter(col("draw") <= cutoff).collect())
    return [
        Profile(identity, form, np.frombuffer(words, dtype=np.int32))
        for _, (identity, form, words) in sample
    ]


def _estimate_prior(positives: np.ndarray, mixture: np.ndarray) -> float:
    """Estimate the class prior by best-bin estimation, using two-fold cross-fitted scores.

    Above a threshold that only positives reach, the ratio of the unlabelled tail fraction to the trusted
    tail fraction equals the prior. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    if min(len(positives), len(mixture)) < 2:
        return 1.0
    models = [
        _fit_logistic_regression(positives[fold::2], mixture[fold::2])
        for fold in (1, 0)
    ]
    positive_scores, mixture_scores = (
        np.sort(np.concatenate([features[fold::2] @ models[fold] for fold in (0, 1)]))
        for features in (positives, mixture)
    )
    positive_tail, mixture_tail = (
        1 - np.searchsorted(scores, positive_scores) / len(scores)
        for scores in (positive_scores, mixture_scores)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _BIN_RISK) / (2 * len(features)))
        for features in (positives, mixture)
    )
    best_idx = np.argmin((mixture_tail + error_bound) / positive_tail)
    return float(
        np.clip(mixture_tail[best_idx] / positive_tail[best_idx], 1 / len(mixture), 1)
    )


def _fit_logistic_regression(positives: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of trusted against unlabelled texts. Its scores rank texts by quality."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        mixture_grad = _sigmoid(mixture @ weights) @ mixture / len(mixture)
        return mixture_grad - _sigmoid(-(positives @ weights)) @ positives / len(
            positives
        )

    return _run_adam(gradient, np.zeros(positives.shape[1]), _PENALTY / len(mixture))


def _minimise_risk(
    positives: np.ndarray, mixture: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted)) under the sigmoid loss.

    The loss saturates far from the decision boundary, so training is warm-started from logistic regression.
    """

    def mean_score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        (positive_mean, positive_grad), (mixture_mean, mixture_grad) = (
            mean_score_and_grad(positives, weights),
            mean_score_and_grad(mixture, weights),
        )
        negative_risk = mixture_mean - prior * positive_mean
        negative_grad = mixture_grad - prior * positive_grad
        return -prior * positive_grad + (negative_grad if negative_risk > 0 else 0)

    return _run_adam(
        gradient, _fit_logistic_regression(positives, mixture), _PENALTY / len(mixture)
    )


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero. The first weight is the intercept and is not regularised."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights)
        grad[1:] += l2_penalty * weights[1:]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
