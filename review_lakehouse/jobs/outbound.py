"""Outbound jobs: topic publishing, TSV exports, JSON extracts and file format conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from review_lakehouse.analytics.explore import top_helpful_reviews
from review_lakehouse.functions.fields import TAB, contains_separator, join_fields
from review_lakehouse.functions.times import MINUTE_FORMAT, Clock, format_utc, now
from review_lakehouse.layers.bronze import read_review_export
from review_lakehouse.operators.sampling import sample_per_group
from review_lakehouse.operators.sizing import repartition_if_small
from review_lakehouse.schemas import BRONZE_REVIEW, REVIEW, TEXT
from review_lakehouse.sources.delimited import read_csv, write_lines
from review_lakehouse.sources.tables import (
    read_table,
    require_row_count,
    write_json,
    write_table,
)
from review_lakehouse.sources.topics import Topic


def publish_reviews(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish stored reviews to a topic as unkeyed, tab-separated messages."""
    topic.publish(read_table(spark, source, REVIEW), join_fields(REVIEW.names))


def publish_rows(
    spark: SparkSession, source: str, topic: Topic, value: str, key: str | None = None
) -> None:
    """Publish any Parquet table to a topic. Value and key are SQL expressions; messages are partitioned by key."""
    topic.publish(
        spark.read.parquet(source), expr(value), None if key is None else expr(key)
    )


def export_reviews(
    spark: SparkSession, source: str, target: str, rejects: str
) -> DataFrame:
    """Export stored reviews as unquoted gzip TSV, quarantining rows that contain tabs or line breaks.

    Checks that the exported and rejected row counts sum to the source count, and returns the exported
    lines without headers.
    """
    reviews = read_table(spark, source, REVIEW)
    has_separator = contains_separator(
        [field.name for field in REVIEW if field.dataType == TEXT]
    )
    write_lines(
        repartition_if_small(reviews)
        .filter(~has_separator)
        .select(join_fields(REVIEW.names)),
        REVIEW.names,
        target,
    )
    rejected = write_table(reviews.filter(has_separator), rejects)

    # This filter cannot drop a data row, because numeric fields never equal their column names.
    lines = (
        spark.read.text(target)
        .toDF("line_text")
        .filter(col("line_text") != TAB.join(REVIEW.names))
    )
    require_row_count(
        lines.count() + rejected.count(), reviews.count(), f"export to {target}"
    )
    return lines


def extract_top_helpful(
    spark: SparkSession, source: str, target: str, count: int = 10
) -> DataFrame:
    """Write the most helpful reviews from a TSV export to a JSON folder, keeping all columns."""
    top_reviews = top_helpful_reviews(
        read_review_export(spark, source), count
    ).persist()
    try:
        extract = write_json(top_reviews, target)
        require_row_count(extract.count(), top_reviews.count(), f"extract to {target}")
    finally:
        top_reviews.unpersist()
    return extract


def extract_titles(
    spark: SparkSession, source: str, target: str, clock: Clock = None
) -> DataFrame:
    """Write the product title and load timestamp of every review in a TSV export to a JSON folder."""
    load_timestamp = format_utc(now(clock), MINUTE_FORMAT).alias("review_timestamp")
    return write_json(
        read_review_export(spark, source).select("product_title", load_timestamp),
        target,
    )


def extract_sample(
    spark: SparkSession, source: str, target: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Write a reproducible random sample of reviews, stratified by star rating, to JSON for manual inspection."""
    sample = sample_per_group(
        read_table(spark, source, BRONZE_REVIEW), "star_rating", size, seed
    )
    return write_json(sample, target)


def csv_to_json(
    spark: SparkSession,
    source: str,
    target: str,
    header: bool = True,
    sep: str = ",",
    crlf: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Convert delimited files to JSON Lines with all values as strings. Without a header, columns are positional."""
    df = read_csv(spark, source, header=header, sep=sep, crlf=crlf)
    return write_json(df, target, "overwrite" if replace else "error")


def csv_to_parquet(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Convert delimited files with a header to Parquet with all values as strings. Fails if the target exists."""
    return write_table(read_csv(spark, source, sep=sep), target, mode="error")
