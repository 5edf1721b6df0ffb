"""Build training tokens from raw documents: filter by language and quality, deduplicate, decontaminate, tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All stages
except the last return a subset of the rows of ``docs``, unmodified.

    python corpus_pipeline.py TABLES TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from review_lakehouse.llm.decontamination import drop_contaminated
from review_lakehouse.llm.language import UNDETERMINED
from review_lakehouse.llm.near_duplicates import drop_near_duplicates
from review_lakehouse.llm.queries import (
    read_corpus_table,
    tokenise_documents,
    with_language,
    with_quality,
)
from review_lakehouse.operators.sizing import TEXT_BYTES_PER_TASK, repartition_if_small
from review_lakehouse.session import build_session
from review_lakehouse.sources.storage import materialize

# Texts in a trained language score above this even if very short or mixed; other scripts score near 0.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    predictions = with_language(_with_row_struct(docs, "doc_id", "text", "lang"))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= LEAST_LANGUAGE_SCORE
    )
    return predictions.filter(is_known_language).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. With no positive ``labels``, drop only those with no words."""
    scored = with_quality(
        _with_row_struct(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return scored.filter(col("predicted") == 1).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or re-parameterised."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return tokenise_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(
            stage(spark, repartition_if_small(docs, TEXT_BYTES_PER_TASK), sf_dir), name
        )
    return docs


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operators cannot overwrite the original columns."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.target
    )
