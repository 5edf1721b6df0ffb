"""Column expressions for review data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, regexp_replace

MIN_RATING = 1
MAX_RATING = 5

# HTML tags and entities.
_HTML_MARKUP_PATTERN = r"</?[a-z][^<>]*>|&#?\w+;"


def is_verified() -> Column:
    """Check whether the purchase is verified. Matches only an exact ``Y``; never null."""
    return col("verified_purchase").eqNullSafe("Y")


def is_free_sample() -> Column:
    """Check whether the reviewer received the product for free through Vine; never null."""
    return col("vine").eqNullSafe("Y")


def has_valid_rating() -> Column:
    """Check whether the rating is between 1 and 5 inclusive; never null."""
    rating = col("star_rating")
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def plain_text() -> Column:
    """Concatenate the headline and body, lowercase the result and strip HTML. Nulls are treated as empty."""
    text = concat_ws(
        ". ", *(coalesce(name, lit("")) for name in ("review_headline", "review_body"))
    )
    return regexp_replace(lower(text), _HTML_MARKUP_PATTERN, " ")
