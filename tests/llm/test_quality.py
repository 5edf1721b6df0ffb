"""Test positive-unlabelled (PU) quality classification. Low-quality texts are synthetic and deliberately corrupted."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from review_lakehouse.llm import queries
from review_lakehouse.llm.quality import (
    sample_documents_by_id,
    fit_on_statistics,
    fit_quality_model,
    score_quality,
)
from review_lakehouse.llm.text_profiles import FORM_STATISTICS, profile_of
from tests.llm.prose import generate_text, words
from tests.support import get_data_folder

JUNK_GENERATORS = (
    lambda rng: generate_text(rng, 80).upper(),
    lambda rng: " ".join(words(rng, 2) * 60),
    lambda rng: " ".join(f"{word} {rng.randrange(10**6)}" for word in words(rng, 50)),
    lambda rng: " ".join(f"<{word}>={{}}" for word in words(rng, 70)),
)


def create_text_df(spark, texts):
    return spark.createDataFrame(
        [(text, "old") for text in texts], "text string, score string"
    )


def good(rng, count):
    return [generate_text(rng, rng.randint(30, 300)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    unlabelled = good(rng, 600) + [
        generate(rng) for generate in JUNK_GENERATORS for _ in range(100)
    ]
    return fit_quality_model(
        create_text_df(spark, good(rng, 400)),
        create_text_df(spark, [None, *unlabelled, *[unlabelled[-1]] * 500]),
    )


def test_computes_form_statistics_for_short_text():
    stats = dict(zip(FORM_STATISTICS, profile_of("Abcd 1 x y\n1 x y #!").form))
    assert (
        stats["capital_share"]
        == stats["symbol_share"]
        == stats["punctuation_share"]
        == 1 / 19
    )
    shares = [
        stats[f"{name}_share"]
        for name in ("short_word", "repeated_word", "commonest_word", "repeated_phrase")
    ]
    assert shares == pytest.approx([6 / 7, 3 / 7, 1 / 7, 1 / 7])


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.9, 1.0])
def test_estimates_class_prior_and_separates_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(3000) < prior
    unlabelled = rng.normal(size=(3000, 4))
    unlabelled[~is_positive, 0] += rng.choice([-6, 6], (~is_positive).sum())
    model = fit_on_statistics(rng.normal(size=(1500, 4)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert np.mean((model.scores(unlabelled) >= 0.5) == is_positive) > 0.96


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    negatives = [generate(rng) for generate in JUNK_GENERATORS for _ in range(10)] + [
        generate_text(rng, 300) + " buy now" * 50_000
    ]
    predicted = [
        row.predicted
        for row in score_quality(
            create_text_df(spark, good(rng, 100) + negatives), model
        ).collect()
    ]
    assert model.classifier.prior == pytest.approx(0.6, abs=0.06)
    assert sum(predicted[:100]) >= 98 and not any(predicted[100:])


def test_detects_well_formed_spam_by_vocabulary(spark):
    rng = random.Random(2)

    def generate_spam(count):
        return [
            text.replace(" ", f" {rng.choice(['casino', 'jackpot'])} ", 1)
            for text in good(rng, count)
        ]

    model = fit_quality_model(
        create_text_df(spark, good(rng, 400)),
        create_text_df(spark, good(rng, 600) + generate_spam(200)),
    )
    predicted = [
        row.predicted
        for row in score_quality(
            create_text_df(spark, good(rng, 100) + generate_spam(100)), model
        ).collect()
    ]
    assert sum(predicted[:100]) >= 98 and sum(predicted[100:]) <= 2


def test_handles_edge_case_rows(spark, model):
    documents = create_text_df(spark, [None, "", "?!", "?!"])
    assert (
        score_quality(documents, model).select("score", "predicted").collect()
        == [(0, 0)] * 4
    )
    assert score_quality(documents.limit(0), model).collect() == []


def test_accepts_documents_when_trained_without_positives(spark):
    documents = create_text_df(spark, ["some words"])
    assert score_quality(
        documents, fit_quality_model(documents.limit(0), documents)
    ).first()[1:] == (0.5, 1)


def test_sample_documents_by_id_respects_row_limit(spark):
    assert (
        sample_documents_by_id(spark.range(100), spark.range(50), sample_rows=7).count()
        == 7
    )


def test_predicts_held_out_labels_without_leakage(spark):
    documents, labels = (
        queries.read_corpus_table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rows = (
        queries.document_quality(spark, get_data_folder("sf0.01"))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.95
        )
    train_positives = labels.filter(
        ~col("doc_id").isin([row.doc_id for row in rows]) & (col("quality") == 1)
    )
    scores = dict(
        queries.with_quality(documents, train_positives)
        .select("doc_id", "score")
        .collect()
    )
    assert all(scores[row.doc_id] == row.score for row in rows)
