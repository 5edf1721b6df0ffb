"""Bronze layer: raw, unfiltered reviews and customers. Reviews are typed and given an ingestion timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, get, size, when

from review_lakehouse.functions.casts import cast_text
from review_lakehouse.functions.fields import split_fields, utf8_text
from review_lakehouse.functions.times import Clock, now
from review_lakehouse.schemas import CUSTOMER, DATE, INT, REVIEW
from review_lakehouse.sources.delimited import read_tsv
from review_lakehouse.sources.tables import write_table


def cast_review_fields(raw_reviews: DataFrame) -> DataFrame:
    """Cast the 15 string columns to the types in the review schema. Invalid values become null."""
    return raw_reviews.select(
        *(
            cast_text(col(field.name), field.dataType).alias(field.name)
            for field in REVIEW
        )
    )


def read_review_export(spark: SparkSession, source: str) -> DataFrame:
    """Read a TSV review export and cast it to the review schema."""
    return cast_review_fields(read_tsv(spark, source, REVIEW))


def load_reviews(
    spark: SparkSession, source: str, target: str, clock: Clock = None
) -> DataFrame:
    """Load a TSV review export into a typed, stamped bronze table, replacing any earlier load."""
    return write_table(
        read_review_export(spark, source).withColumn("review_timestamp", now(clock)),
        target,
    )


def load_customers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a TSV customer export, all as text, into the bronze customer table, replacing any earlier load."""
    return write_table(read_tsv(spark, source, CUSTOMER), target)


def _message_fields() -> Column:
    return split_fields(utf8_text("msg_value"), len(REVIEW))


def parse_messages(records: DataFrame, clock: Clock = None) -> DataFrame:
    """Parse each topic record into one bronze review, even if the record is malformed.

    Missing fields become null and extra fields are ignored. Unlike in file loads, empty strings are preserved.
    """
    split_records = records.select(
        _message_fields().alias("fields"), now(clock).alias("review_timestamp")
    )
    typed_cols = [
        cast_text(get("fields", i), field.dataType).alias(field.name)
        for i, field in enumerate(REVIEW)
    ]
    return split_records.select(*typed_cols, "review_timestamp")


def diagnose_messages(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each topic record's first parse error, or null if it parses cleanly."""

    def has_cast_failure(data_type) -> Column:
        raw_values = [
            get("fields", i)
            for i, field in enumerate(REVIEW)
            if field.dataType == data_type
        ]
        return array_contains(
            array(
                *(
                    (value != "") & cast_text(value, data_type).isNull()
                    for value in raw_values
                )
            ),
            True,
        )

    reason = (
        when(col("fields").isNull(), "null_value")
        .when(size("fields") != len(REVIEW), "field_count")
        .when(has_cast_failure(INT), "bad_integer")
        .when(has_cast_failure(DATE), "bad_date")
    )
    return records.withColumn("fields", _message_fields()).select(
        *records.columns, reason.alias("reason")
    )
