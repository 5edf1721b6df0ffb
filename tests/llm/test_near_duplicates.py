"""Test similarities against a reference implementation and clusters against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from review_lakehouse.llm import near_duplicates, probminhash, queries
from review_lakehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.prose import generate_text, perturb_text
from tests.support import get_data_folder

SCHEMA = "doc_id long, text string"
SMALL_BLOCK_SIMILARITY = SimilarityConfig(block_shingles=8 * 2048)


def compute_shingle_weights(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows):
    weights, clusters = {key: compute_shingle_weights(text) for key, text in rows}, {
        key: key for key, _ in rows
    }
    for left, right in combinations(clusters, 2):
        low, high = sorted([clusters[left], clusters[right]])
        is_candidate = low < high and not weights[left].keys().isdisjoint(
            weights[right]
        )
        if (
            is_candidate
            and reference_probability_jaccard(weights[left], weights[right])
            >= 0.8 - 1e-9
        ):
            clusters = {
                key: low if label == high else label for key, label in clusters.items()
            }
    return clusters


def test_probability_jaccard_upper_bound_and_estimate_agree_with_reference():
    rng = random.Random(0)
    base = generate_text(rng, 150)
    line = " " + generate_text(rng, 40)
    texts = [
        base + line * 30,
        base + line,
        perturb_text(rng, base, 4),
        line * 3,
        "two words",
        generate_text(rng, 4000) + base,
    ]
    shingles = [probminhash.weighted_shingles(text, 5) for text in texts]
    bounds = probminhash.similarity_bounds(shingles)
    signatures = [probminhash.signature(s, 4096) for s in shingles]
    for i, j in combinations(range(len(texts)), 2):
        exact = reference_probability_jaccard(
            compute_shingle_weights(texts[i]), compute_shingle_weights(texts[j])
        )
        assert probminhash.probability_jaccard(
            shingles[i], shingles[j]
        ) == pytest.approx(exact)
        assert bounds[i, j] >= exact - 1e-5
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)


def test_signature_samples_shingles_in_proportion_to_weight():
    shingles = probminhash.Shingles(
        np.array([11, 22, 33], dtype=np.uint64), np.array([0.9, 0.09, 0.01])
    )
    signature = probminhash.signature(shingles, 20_000)
    assert [np.mean(signature == value) for value in shingles.hashes] == pytest.approx(
        shingles.weights, abs=0.01
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SMALL_BLOCK_SIMILARITY],
    ids=["one tile", "many tiles"],
)
def test_clusters_match_brute_force(spark, similarity, as_if_large):
    """Cover variants near the threshold, their near-duplicates, a transitive chain and texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text(rng, 200)
    passage = generate_text(rng, 150)
    chain = [generate_text(rng, 200)]
    variants = [perturb_text(rng, base, rng.randint(1, 9)) for _ in range(90)]
    shared_passage_texts = [passage + " " + generate_text(rng, 45) for _ in range(60)]
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 3))
    near_duplicate_texts = [
        perturb_text(rng, text, 3) for text in variants[:20] + shared_passage_texts[:20]
    ]
    texts = [
        *variants,
        *shared_passage_texts,
        *chain,
        *[base] * 20,
        *near_duplicate_texts,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = near_duplicate_classes(
        spark.createDataFrame(rows, SCHEMA), similarity=similarity
    )
    assert dict(actual.collect()) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    "changes", [1, 4], ids=["near each other", "near only their original"]
)
def test_large_cluster_takes_linear_work_with_bounded_tiles(
    spark, monkeypatch, changes
):
    rng = random.Random(2)
    original_verify = near_duplicates._verify
    tile_sizes = []
    base = generate_text(rng, 200)
    texts = [perturb_text(rng, base, changes) for _ in range(1199)] + [base]
    texts += [base + " " + generate_text(rng, 90) for _ in range(300)]

    def verify_spy(tile_assignments, *args):
        tile_sizes.extend(
            row[-1]
            for row in tile_assignments.groupBy("anchor", "tile").count().collect()
        )
        return original_verify(tile_assignments, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    documents = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    actual = near_duplicate_classes(
        documents, similarity=SimilarityConfig(block_shingles=32 * 2048)
    )
    assert dict(actual.collect()) == {
        doc_id: doc_id if doc_id >= 1200 else 0 for doc_id in range(1500)
    }
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 8 * len(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 40_000)
    tokens = [f"w{i}" for i in range(15)]
    rows = [
        (1, None),
        (2, ""),
        (3, "!!"),
        (4, "??"),
        (5, "!!"),
        (6, "Tiny text"),
        (7, "tiny, TEXT"),
        (None, "no id"),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (9, long_text),
        (10, perturb_text(rng, long_text, 100)),
    ]
    rows += [
        (11, long_text[:20_000] + generate_text(rng, 20_000)),
        (12, " ".join(tokens[:14])),
        (13, " ".join(tokens[:12])),
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents = documents.selectExpr(
        "0 AS class_id", "text", "1 AS id", "doc_id", "2 AS count"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        1,
        3,
        4,
        6,
        8,
        9,
        11,
        12,
    ]
    assert near_duplicate_classes(documents.limit(0)).collect() == []


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [
        ("a", 1, "short"),
        ("c", 1, "the longer text"),
        ("b", 1, "the longer text"),
        ("a", 3, "only once"),
    ]
    rows += [
        ("b", 2, "another long text"),
        ("c", 2, "another long text"),
        ("a", 2, None),
    ]
    documents = (
        spark.createDataFrame(rows, f"row string, {SCHEMA}")
        .selectExpr("*", "map('k', 1) AS id")
        .coalesce(1)
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert [row[:3] for row in deduplicated.orderBy("doc_id").collect()] == [
        rows[2],
        rows[4],
        rows[3],
    ]


def test_duplicate_classes_query_matches_brute_force(spark):
    rows = (
        queries.read_corpus_table(spark, get_data_folder("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(
        queries.duplicate_classes(spark, get_data_folder("sf0.001")).collect()
    ) == brute_force_clusters(rows)
