"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams that two texts share, for every length up to a maximum, and is
normalised so that self-similarity is 1. This is the blended-spectrum presence kernel of Ionescu, Popescu
and Cahill (2014). The Nyström method approximates the full kernel matrix from a small set of
landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number, when

from review_lakehouse.llm.codepoints import (
    GOLDEN_GAMMA,
    LETTER,
    MARK,
    classify_code_points,
    code_points,
)
from review_lakehouse.llm.expressions import sanitize_text, deterministic_uniform
from review_lakehouse.llm.workers import prepare_workers, iter_strings
from review_lakehouse.sources.storage import materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_TEXTS_PER_MATMUL = 64
_FITTING_TASKS = 8
_EXCERPT_CHARS = 60
_MIN_EIGENVALUE = 1e-4


@dataclass(frozen=True)
class Spectrum:
    """The landmarks' vocabulary of hashed n-grams. Other n-grams add nothing to a dot product with a landmark."""

    longest: int
    known: np.ndarray

    @classmethod
    def of(cls, landmarks: Sequence[str], max_n: int) -> "Spectrum":
        return cls(
            max_n,
            np.flatnonzero(
                np.any([ngram_presence(text, max_n) for text in landmarks], axis=0)
            ),
        )

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        """Return one feature vector per text. Its dot product with a landmark's vector is their kernel value."""
        features = np.empty((len(texts), len(self.known)), dtype=np.float32)
        for row, text in zip(features, texts):
            presence = ngram_presence(text, self.longest)
            row[:] = presence.take(self.known)
            row /= max(1, np.count_nonzero(presence)) ** 0.5
        return features


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` premultiplies landmarks and coefficients, so one matmul scores a batch."""

    languages: tuple[str, ...]
    spectrum: Spectrum
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        outputs = self.spectrum.vectors(texts) @ self.weights
        scores = outputs.max(axis=1).clip(0, 1).round(6)
        return [
            (self.languages[index], float(score))
            for index, score in zip(outputs.argmax(axis=1), scores)
        ]


def ngram_presence(text: str, max_n: int) -> np.ndarray:
    """Return a presence mask of hashed character n-grams over the lowercased, single-space-padded words."""
    presence = np.zeros(1 << _HASH_BITS, dtype=bool)
    points = code_points(f" {text.lower()} ")
    char_classes = classify_code_points(points)
    if char_classes.min() > LETTER:
        return presence
    in_word = char_classes <= MARK
    keep_mask = in_word | np.concatenate(([True], in_word[:-1]))
    letters = np.where(in_word, points, ord(" "))[keep_mask].astype(np.uint64)
    ngram_hashes = letters * GOLDEN_GAMMA
    for length in range(1, max_n + 1):
        presence[(ngram_hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)] = True
        ngram_hashes = (ngram_hashes[:-1] + letters[length:]) * GOLDEN_GAMMA
    return presence


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 2_000,
    landmarks: int = 384,
    max_ngram_length: int = 4,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit a classifier for ``label`` on a deterministic sample of about ``rows_per_language`` texts per language.

    Rows with no label or no letters are ignored, and duplicates count once. If no training rows remain,
    the model always predicts ``und``. The number of languages must not exceed ``landmarks``.
    Only the landmarks and a few matrices with ``landmarks`` rows are collected to the driver.
    """
    prepare_workers(labelled.sparkSession)
    examples = labelled.select(
        sanitize_text(text).alias("text"), col(label).cast("string").alias("language")
    )
    sample = _sample_per_language(
        examples.dropna(subset="language"), rows_per_language, most_languages=landmarks
    )
    languages = tuple(
        sorted(row.language for row in sample.select("language").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), Spectrum.of([""], max_ngram_length), np.zeros((0, 1))
        )

    landmark_texts = _select_landmarks(sample, landmarks // len(languages))
    spectrum = Spectrum.of(landmark_texts, max_ngram_length)
    basis = spectrum.vectors(landmark_texts)
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    component_mask = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, component_mask] / np.sqrt(eigenvalues[component_mask])

    gram, moments = _kernel_moments(sample, spectrum, landmark_texts, languages)
    regularised_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        component_mask.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularised_gram, whitening.T @ moments)
    return LanguageModel(languages, spectrum, basis.T @ coefficients)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the regression output clipped to [0, 1], without a shuffle.

    Null text or text without letters is labelled ``und`` with score 0. Text in a script not seen during
    training scores near 0. Ties are broken alphabetically by language.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            pair
            for batch in batched(iter_strings(texts), _TEXTS_PER_MATMUL)
            for pair in model.predict(batch)
        ]
        return pa.array(
            results, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    prediction = predict(sanitize_text(text))
    language = when(
        sanitize_text(text).rlike(r"\p{L}"), prediction["language"]
    ).otherwise(UNDETERMINED)
    return documents.withColumns({"lang_pred": language, "score": prediction["score"]})


def _sample_per_language(
    df: DataFrame, rows_per_language: int, most_languages: int
) -> DataFrame:
    counts = materialize(df.groupBy("language").count(), "language-counts")
    if counts.count() > most_languages:
        raise ValueError(
            f"there are more languages than the {most_languages} landmarks"
        )
    sampled = df.join(broadcast(counts), "language").filter(
        deterministic_uniform("text") * col("count") < rows_per_language
    )
    deduplicated = materialize(
        sampled.select("language", "text").distinct(), "language-sample"
    )
    return deduplicated.filter(col("text").rlike(r"\p{L}"))


def _select_landmarks(sample: DataFrame, per_language: int) -> list[str]:
    """Select landmarks, alternating full texts and excerpts so that both long and short inputs are represented."""
    rank = row_number().over(
        Window.partitionBy("language").orderBy(deterministic_uniform("text"))
    )
    selected = sample.select("language", rank.alias("place"), "text").filter(
        col("place") <= per_language
    )
    return [
        row.text if row.place % 2 else _excerpt(row.text)
        for row in sorted(selected.collect())
    ]


def _excerpt(text: str) -> str:
    start = zlib.crc32(text.encode()) % max(1, len(text) - _EXCERPT_CHARS)
    return text[start : start + _EXCERPT_CHARS]


def _kernel_moments(
    sample: DataFrame,
    spectrum: Spectrum,
    landmarks: Sequence[str],
    languages: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``K.T @ K`` and ``K.T @ Y`` averaged over texts, for landmark kernels K and one-vs-rest targets Y.

    Each text is used twice: once in full, and once as an excerpt to represent short inputs.
    """
    shape = (len(landmarks), len(landmarks) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = spectrum.vectors(landmarks)
        total = np.zeros(shape)
        examples = (
            pair
            for batch in batches
            for pair in zip(
                iter_strings(batch["text"]), iter_strings(batch["language"])
            )
        )
        for minibatch in batched(examples, _TEXTS_PER_MATMUL):
            texts, labels = zip(*minibatch)
            kernels = (
                spectrum.vectors([*texts, *map(_excerpt, texts)]) @ basis.T
            ).astype(np.float64)
            targets = np.eye(len(languages))[
                [languages.index(label) for label in labels * 2]
            ]
            total += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate, "total binary")
        .collect()
    )
    mean = (
        sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
        / sample.count()
    )
    return mean[:, : len(landmarks)], mean[:, len(landmarks) :]
