"""Test contamination detection on injected leaks and near misses. The benchmark questions are synthetic."""

import random
import re

import pytest

from review_lakehouse.llm import queries
from review_lakehouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm.prose import generate_text
from tests.support import get_data_folder

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much farther than {} does {} have to walk on {} way?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Mary", 5, "miles", "Tom", "Mary", "her"
)
FACT = "the longest river of the southern continent rises in a größer glacier and reaches the sea near the old harbour"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, FACT),
    (2, FACT),
    (3, "which metal is liquid when cold"),
    (4, "Yes it is"),
    (5, " ".join(map(str, range(20)))),
    (6, None),
    (None, "an item that has no id but still has enough words to be found again"),
]
# (text, expected match), where the match is (item_id, reparameterised), or None for clean text.
CASES = [
    (f"Homework. {ORIGINAL_QUESTION} Answer below.", (1, False)),
    (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), (1, False)),
    (ORIGINAL_QUESTION.title(), (1, False)),
    (
        QUESTION_TEMPLATE.format(
            "Åsa",
            "1",
            "kilometre",
            "Omar",
            "1,200.5",
            "kilometres",
            "Åsa",
            "Omar",
            "his",
        ),
        (1, True),
    ),
    (
        QUESTION_TEMPLATE.format("Ann", "two", "km", "Bo", 7, "km", "Ann", "Bo", "her"),
        (1, True),
    ),
    (QUESTION_TEMPLATE.format("Ann", 2, "km", "Bo", 7, "km", "Cy", "Di", "her"), None),
    (
        QUESTION_TEMPLATE.format("Ann", 2, "km", "Ann", 7, "km", "Ann", "Ann", "her"),
        None,
    ),
    (
        QUESTION_TEMPLATE.format("Ann", 2, "km", "Bo", 7, "hours", "Ann", "Bo", "her"),
        None,
    ),
    (generate_text(random.Random(0), 50_000) + " " + FACT.upper(), (2, False)),
    (FACT.replace("größer", "small"), (2, False)),
    (" ".join(FACT.split()[:13]), (2, False)),
    (" ".join(FACT.split()[:12] * 3), None),
    ("Quiz: Which metal is liquid when cold?", (3, False)),
    ("Yes it is", None),
    (" ".join(map(str, range(20))), (5, False)),
    (" ".join(map(str, range(100, 140))), None),
    (BENCHMARK[-1][1], (None, False)),
    (None, None),
    ("", None),
]


@pytest.fixture
def documents(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame([*rows, rows[0], rows[5], (None, FACT)], DOCUMENTS)
    return df.selectExpr("0 AS item_id", "*", "1 AS id", "2 AS contaminated")


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(keys_per_scan=40)],
    ids=["one scan", "several scans"],
)
def test_detects_contamination_and_ignores_near_misses(
    spark, documents, matching, as_if_large
):
    actual = find_contamination(
        documents, spark.createDataFrame(BENCHMARK, ITEMS), matching=matching
    ).collect()
    expected = [(doc_id, *match) for doc_id, (_, match) in enumerate(CASES) if match]
    assert (
        sorted((row.doc_id, row.item_id, row.reparameterised) for row in actual)
        == expected
    )
    assert {row.doc_id: row.coverage for row in actual if row.coverage < 1} == {
        9: 19 / 20,
        10: 13 / 20,
    }


def test_drop_contaminated_leaves_other_rows_unchanged(spark, documents):
    actual = drop_contaminated(
        documents, spark.createDataFrame(BENCHMARK, ITEMS)
    ).collect()
    expected = [
        row
        for row in documents.collect()
        if row.doc_id is None or not CASES[row.doc_id][1]
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_tables(spark, documents):
    benchmark = spark.createDataFrame(BENCHMARK, ITEMS)
    flags = flag_contamination(documents, benchmark.limit(0)).collect()
    assert [row[1:] for row in flags] == [(False, 0, 0, False)] * documents.count()
    assert flag_contamination(documents.limit(0), benchmark).collect() == []


def test_contamination_query_matches_13_gram_overlap(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.upper())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    folder = get_data_folder("sf0.01")
    documents, items = (
        queries.read_corpus_table(spark, folder, name).collect()
        for name in ("documents", "benchmark")
    )
    item_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    actual = dict(
        queries.benchmark_contamination(spark, folder)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        row.doc_id: not item_ngrams.isdisjoint(extract_ngrams(row.text))
        for row in documents
    } and any(actual.values())
