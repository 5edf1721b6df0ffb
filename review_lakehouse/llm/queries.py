"""Predefined queries over a directory of corpus tables, each a Parquet file or directory ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from review_lakehouse.llm import quality
from review_lakehouse.llm.byte_bpe import BytePairCodec, encode_and_decode
from review_lakehouse.llm.decontamination import flag_contamination
from review_lakehouse.llm.language import fit_language_model, identify_languages
from review_lakehouse.llm.main_text import extract_main_text
from review_lakehouse.llm.near_duplicates import near_duplicate_classes
from review_lakehouse.llm.url_filters import ALLOW, BLOCK, filter_urls, site_rules
from review_lakehouse.operators.sizing import TEXT_BYTES_PER_TASK, repartition_if_small

# Each rule is (action, host, path prefix).
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

URL_VERDICTS_SQL = """
WITH rules(action, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.action, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    predictions = with_language(_read_texts(spark, corpus_dir, "documents"))
    return predictions.select(
        "doc_id", _held_out_for_language().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` from training."""
    scored = with_quality(
        _read_texts(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "labels"),
    )
    return scored.select(
        "doc_id", _held_out_for_quality().alias("held_out"), "score", "predicted"
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum id."""
    return near_duplicate_classes(_read_texts(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's host and path, with the verdict of the longest matching rule in ``SITE_RULES``."""
    return filter_urls(
        read_corpus_table(spark, corpus_dir, "pages"), site_rules(spark, SITE_RULES)
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(_read_texts(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    return flag_contamination(
        _read_texts(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenise_documents(_read_texts(spark, corpus_dir, "documents")).drop(
        "token_ids"
    )


def with_language(documents: DataFrame) -> DataFrame:
    """Fit on the ``lang`` labels of the training split, then predict the language of all documents."""
    return identify_languages(
        documents, fit_language_model(documents.filter(~_held_out_for_language()))
    )


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the training split with label 1 as positive, then score all documents. Other labels are ignored."""
    is_train = ~_held_out_for_quality()
    trusted = quality.sample_documents_by_id(
        documents, labels.filter(is_train & (col("quality") == 1)).select("doc_id")
    )
    return quality.score_quality(
        documents, quality.fit_quality_model(trusted, documents.filter(is_train))
    )


def tokenise_documents(
    documents: DataFrame, ranks_file: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, with the token count and SHA-256 digests for verification."""
    codec = BytePairCodec.load(ranks_file)
    return encode_and_decode(documents.select("doc_id", "text"), codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, corpus_dir, table_name), TEXT_BYTES_PER_TASK
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _held_out_for_language() -> Column:
    return _in_fold(2, folds=4)


def _held_out_for_quality() -> Column:
    return _in_fold(1, folds=3)
