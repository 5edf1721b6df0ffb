"""Test bottom-k fingerprints against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from review_lakehouse.llm.fingerprints import BottomK, as_hex, fingerprint_documents
from tests.llm.prose import get_physical_plan, words

SCHEME = BottomK()


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}


def compare_sketches(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    sketches = pairs_df.select(
        SCHEME.sketch("one").alias("a"), SCHEME.sketch("other").alias("b")
    )
    a, b = col("a"), col("b")
    return sketches.select(
        SCHEME.resemblance(a, b), SCHEME.containment(a, b), SCHEME.distinct_shingles(a)
    ).collect()


@pytest.mark.parametrize("length, error", [(60, 1e-12), (3000, 0.17)])
def test_estimates_are_exact_for_short_texts_and_unbiased_for_long_texts(
    spark, length, error
):
    rng = random.Random(length)
    pairs = [
        (
            left := words(rng, length),
            left[: length * step // 20] + words(rng, length // 2),
        )
        for step in range(21)
    ]
    errors = []
    for (left, right), actual in zip(
        pairs, compare_sketches(spark, [tuple(map(" ".join, pair)) for pair in pairs])
    ):
        a, b = shingles(left), shingles(right)
        errors.append(
            (
                actual[0] - len(a & b) / len(a | b),
                actual[1] - len(a & b) / len(a),
                actual[2] / len(a) - 1,
            )
        )
    for metric_errors in zip(*errors):
        assert (
            max(map(abs, metric_errors)) < 2 * error
            and abs(sum(metric_errors)) / len(metric_errors) < error / 3
        )


def test_sketch_metrics_for_empty_and_short_texts(spark):
    long_text = " ".join(words(random.Random(0), 100_000))
    pairs = [
        (None, "?!"),
        ("", "a b"),
        ("A, b.", "a b"),
        ("a b", "b a"),
        ("a b", long_text),
    ]
    assert compare_sketches(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_overlapping_chunks_match_full_document_fingerprint(spark):
    book = words(random.Random(2), 2004)
    rows = [
        ("book", " ".join(book[start : start + 54])) for start in range(0, 2000, 50)
    ] * 2
    rows += [("whole", " ".join(book)), (None, "a b"), ("blank", None)]
    chunks = fingerprint_documents(
        spark.createDataFrame(rows, "hash string, text string")
    )
    merged = SCHEME.merge_parts(chunks, "hash")
    assert "WindowGroupLimit" in get_physical_plan(merged)
    actual = dict(merged.collect())
    assert actual["book"] == actual["whole"] and [
        len(actual[key]) for key in ("book", None, "blank")
    ] == [128, 1, 0]
    half_sketches = (
        SCHEME.sketch(lit(" ".join(half))) for half in (book[:1004], book[1000:])
    )
    assert (
        spark.range(1).select(SCHEME.merge(*half_sketches)).first()[0]
        == actual["whole"]
    )


def test_handles_duplicate_rows_column_collisions_and_empty_table(spark):
    documents = spark.createDataFrame(
        [("a b c d e f", "old")] * 2, "text string, fingerprint string"
    )
    result = fingerprint_documents(documents)
    assert result.columns == [
        "text",
        "fingerprint",
        "distinct_shingles",
    ] and "Exchange" not in get_physical_plan(result)
    first_hex, second_hex = (
        row[0] for row in result.select(as_hex("fingerprint")).collect()
    )
    assert first_hex == second_hex and len(first_hex) == 32
    assert fingerprint_documents(documents.limit(0)).collect() == []
