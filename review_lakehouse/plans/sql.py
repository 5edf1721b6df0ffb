"""DuckDB SQL fragments shared by the ``*_SQL`` statements. Each table is exposed as a view of the same name."""

from collections.abc import Sequence

from review_lakehouse.schemas import (
    CUSTOMER,
    CUSTOMER_ATTRIBUTES,
    DATE,
    GOLD_KEYS,
    INT,
    REVIEW,
    SILVER_REVIEW,
)

REVIEW_COLUMNS = ", ".join(REVIEW.names)
SILVER_COLUMNS = ", ".join(SILVER_REVIEW.names)
ATTRIBUTE_COLUMNS = ", ".join(CUSTOMER_ATTRIBUTES)
GOLD_COLUMNS = f"{', '.join(GOLD_KEYS)}, avg(star_rating) AS average_star_rating"

DECIMAL_PATTERN = r"'[[:space:]]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[[:space:]]*'"
_INTEGER_PATTERN = r"'^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$'"
_DATE_PATTERN = (
    r"'(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*$'"
)


def whole_number(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, {_INTEGER_PATTERN}, 1) AS INTEGER)"


def calendar_date(text: str) -> str:
    year, month, day = (
        f"nullif(regexp_extract({text}, {_DATE_PATTERN}, {group}), '')"
        for group in (1, 2, 3)
    )
    return f"TRY_CAST(nullif({year}, '0000') || '-' || ifnull({month}, '1') || '-' || ifnull({day}, '1') AS DATE)"


def cast_review_columns(raw_reviews: str) -> str:
    converters = {INT: whole_number, DATE: calendar_date}
    cast_exprs = [
        f"{converters[f.dataType](f.name)} AS {f.name}"
        for f in REVIEW
        if f.dataType in converters
    ]
    return f"(SELECT * REPLACE ({', '.join(cast_exprs)}) FROM {raw_reviews})"


def parse_export_lines(relation: str, columns: Sequence[str]) -> str:
    select_list = ", ".join(
        f"nullif(fields[{position}], '') AS {name}"
        for position, name in enumerate(columns, start=1)
    )
    return f"""(
        SELECT {select_list} FROM (
            SELECT string_split(line_text, chr(9)) AS fields FROM {relation}
            WHERE line_no <> 1 AND regexp_matches(line_text, '[^[:space:]]')))"""


def build_silver_query(reviews: str, customers: str) -> str:
    return f"""(
        SELECT r.*, {ATTRIBUTE_COLUMNS} FROM {reviews} r JOIN {customers} c ON r.customer_id = c.customer_id
        WHERE verified_purchase = 'Y')"""


def greatest(relation: str, key: str, order_by: str) -> str:
    sort_exprs = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {sort_exprs}) = 1)"


def watermark(max_event_time: str) -> str:
    return f"date_trunc('millisecond', {max_event_time}) - INTERVAL 10 SECOND"


def filter_finalised(relation: str) -> str:
    """Build a subquery selecting the rows at or before the final watermark."""
    return f"(SELECT * FROM {relation} QUALIFY review_timestamp <= {watermark('max(review_timestamp) OVER ()')})"


def to_utc(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')"


SILVER = build_silver_query("bronze_reviews", "bronze_customers")
EXPORTED_TEXT = parse_export_lines("review_lines", REVIEW.names)
EXPORTED_REVIEWS = cast_review_columns(EXPORTED_TEXT)
EXPORTED_CUSTOMERS = parse_export_lines("customer_lines", CUSTOMER.names)

MESSAGES = """(
    SELECT *, string_split(decode(msg_value), chr(9)) AS fields FROM review_messages WHERE topic = 'reviews')"""
_MESSAGE_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(REVIEW.names, start=1)
)
MESSAGE_REVIEWS = cast_review_columns(
    f"(SELECT {_MESSAGE_FIELDS}, msg_timestamp AS review_timestamp FROM {MESSAGES})"
)

REVIEW_LINE = " || chr(9) || ".join(
    f"ifnull(CAST({name} AS VARCHAR), '')" for name in REVIEW.names
)
