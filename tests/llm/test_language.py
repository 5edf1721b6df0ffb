"""Test the spectrum kernel against its definition and the language classifier on unseen texts."""

import random

import pytest

from review_lakehouse.llm import queries
from review_lakehouse.llm.language import (
    Spectrum,
    fit_language_model,
    identify_languages,
)
from tests.llm.prose import SYLLABLES, get_physical_plan, generate_text
from tests.support import get_data_folder

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on class-imbalanced data that includes null, digit-only, unlabelled and duplicate texts."""
    rng = random.Random(0)
    sizes = {"aa": 900, "bb": 40, "cc": 40, "dd": 15}
    rows = [
        (generate_text(rng, rng.randint(20, 200), lang), lang)
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    rows += [
        (None, "aa"),
        ("1234", "digits"),
        (generate_text(rng, 50), None),
        *[rows[0]] * 300,
    ]
    return fit_language_model(
        spark.createDataFrame(rows, SCHEMA), rows_per_language=100, landmarks=80
    )


def test_kernel_equals_normalised_shared_ngram_count():
    def extract_ngrams(text):
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    left, right = Spectrum.of(["banana band"], 3).vectors(
        ["banana band", "A BANDANA, 12 bandanas!"]
    )
    a = extract_ngrams(" banana band ")
    b = extract_ngrams(" a bandana bandanas ")
    assert left @ left == pytest.approx(1) and left @ right == pytest.approx(
        len(a & b) / (len(a) * len(b)) ** 0.5
    )


def test_classifies_unseen_texts_of_varying_length(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, length, lang), lang)
        for lang in SYLLABLES
        for length in (6, 15, 40, 400, 20_000)
    ]
    result = identify_languages(spark.createDataFrame(rows, SCHEMA), model)
    assert model.languages == tuple(SYLLABLES) and "Exchange" not in get_physical_plan(
        result
    )
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1 for row in result.collect()
    )


def test_prediction_uses_end_of_long_text(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 5, "aa") + " 0" * 100_000 + generate_text(rng, 300, "cc")
    assert (
        identify_languages(spark.createDataFrame([(text, "aa")], SCHEMA), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (text, "old", "old")
        for text in (
            None,
            "",
            "12 + 3!",
            "12 + 3!",
            "这是一段没有学过的文字，应当得到很低的分数",
        )
    ]
    documents = spark.createDataFrame(
        rows, "text string, score string, lang_pred string"
    )
    *non_alphabetic, unseen_language = (
        identify_languages(documents, model).select("lang_pred", "score").collect()
    )
    assert non_alphabetic == [("und", 0)] * 4 and unseen_language.score < 0.1
    assert identify_languages(documents.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    documents = spark.createDataFrame([("some words", None)], SCHEMA)
    assert identify_languages(documents, fit_language_model(documents)).first()[2:] == (
        "und",
        0,
    )


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            spark.createDataFrame([("a", "x"), ("b", "y")], SCHEMA), landmarks=1
        )


def test_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    df = queries.document_languages(spark, folder).join(
        queries.read_corpus_table(spark, folder, "documents"), "doc_id"
    )
    is_correct = [row.lang_pred == row.lang for row in df.filter("held_out").collect()]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98
