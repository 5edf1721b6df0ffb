"""Test that each pipeline stage removes exactly the synthetic bad records injected for it."""

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from review_lakehouse.sources.storage import materialize
from tests.llm.prose import generate_text, perturb_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, score string, row string"


def write_tables(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


@pytest.fixture
def stage_results(monkeypatch):
    results = {}

    def materialize_spy(docs, name):
        return results.setdefault(name, materialize(docs, name))

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    return results


def test_each_stage_removes_only_its_injected_records(
    spark, path, codec, stage_results
):
    rng = random.Random(0)
    clean = {
        key: (generate_text(rng, rng.randint(120, 300), lang), lang)
        for key, lang in enumerate(["aa", "bb"] * 150)
    }
    benchmark_text = generate_text(rng, 25)
    injected_by_stage = {
        "language_id": {
            1000: None,
            1001: "",
            1002: "12345 67",
            1003: "这是一段没有学过的文字应当被去掉",
        },
        "quality": {
            key: generate_text(rng, 150).upper().replace(" ", "!! ")
            for key in range(2000, 2060)
        },
        "near_duplicates": {3000: clean[0][0], 3001: perturb_text(rng, clean[2][0], 1)},
        "decontamination": {
            4000: f"{generate_text(rng, 90)} {benchmark_text} {generate_text(rng, 90)}"
        },
    }
    rows = {key: (key, *entry, "own", None) for key, entry in clean.items()}
    rows |= {
        key: (key, text, None, "own", None)
        for cases in injected_by_stage.values()
        for key, text in cases.items()
    }
    write_tables(
        spark,
        path("tables"),
        list(rows.values()),
        [(key, 1) for key in clean],
        [(1, benchmark_text)],
    )

    tokens = corpus_pipeline.run_pipeline(spark, path("tables")).collect()
    for stage, cases in injected_by_stage.items():
        rows = {key: row for key, row in rows.items() if key not in cases}
        assert sorted(stage_results[stage].collect()) == sorted(rows.values())
    assert {row.doc_id: codec.decode(row.token_ids).decode() for row in tokens} == {
        k: v[0] for k, v in clean.items()
    }
    assert all(
        row.decoded_sha256 == sha256(clean[row.doc_id][0].encode()).hexdigest()
        for row in tokens
    )


def test_handles_empty_tables(spark, path):
    write_tables(spark, path("tables"), [], [], [])
    assert corpus_pipeline.run_pipeline(spark, path("tables")).collect() == []
