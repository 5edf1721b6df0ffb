"""Canonical table schemas. Field order also defines field positions in files and messages."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BYTES = BinaryType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each of ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


# Review fields as they appear in an export file or a message.
REVIEW = build_schema(
    marketplace=TEXT,
    customer_id=TEXT,
    review_id=TEXT,
    product_id=TEXT,
    product_parent=TEXT,
    product_title=TEXT,
    product_category=TEXT,
    star_rating=INT,
    helpful_votes=INT,
    total_votes=INT,
    vine=TEXT,
    verified_purchase=TEXT,
    review_headline=TEXT,
    review_body=TEXT,
    purchase_date=DATE,
)

# Customer fields. date_of_birth is kept as the raw source string.
CUSTOMER = build_schema(
    customer_id=TEXT,
    customer_name=TEXT,
    gender=TEXT,
    date_of_birth=TEXT,
    city=TEXT,
    state=TEXT,
)
CUSTOMER_ATTRIBUTES = tuple(CUSTOMER.names[1:])

# review_timestamp is the ingestion time, not the time the review was written.
BRONZE_REVIEW = build_schema(*REVIEW, review_timestamp=TIMESTAMP)

# delivery_no is the arrival order of a row's files in the bronze folder.
DELIVERED_REVIEW = build_schema(*BRONZE_REVIEW, delivery_no=INT)

SILVER_REVIEW = build_schema(*BRONZE_REVIEW, *CUSTOMER[1:])

# Grouping keys of the gold fact table.
GOLD_KEYS = (
    "city",
    "state",
    "review_timestamp",
    "date_of_birth",
    "gender",
    "helpful_votes",
    "purchase_date",
)
GOLD_FACT = build_schema(
    *(SILVER_REVIEW[key] for key in GOLD_KEYS), average_star_rating=DOUBLE
)
GOLD_VOTES = build_schema(
    gender=TEXT, review_timestamp=TIMESTAMP, total_helpful_votes=LONG
)

TOPIC_RECORD = build_schema(
    msg_key=BYTES,
    msg_value=BYTES,
    topic=TEXT,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

FILE_LINE = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

SCORE = build_schema(player=TEXT, game=TEXT, score=TEXT)
