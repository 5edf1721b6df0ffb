"""Lenient string casts: invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when
from pyspark.sql.types import DataType

from review_lakehouse.schemas import DATE, DOUBLE, INT, LONG, TEXT

# Accepted input formats. \s and \d match ASCII only, and \z, unlike $, rejects a trailing newline.
_INTEGER_PART_PATTERN = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(?:-\d{1,2}(?:-\d{1,2}(?:[ T].*)?)?)?\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def to_int(text: Column, kind: DataType = INT) -> Column:
    """Parse an optionally signed integer, dropping surrounding whitespace and any fraction: ``' 4.7 '`` gives 4."""
    return nullif(regexp_extract(text, _INTEGER_PART_PATTERN, 1), lit("")).try_cast(
        kind
    )


def is_decimal(text: Column) -> Column:
    """Check whether the string is a decimal number. Rejects ``NaN``, ``Infinity`` and ``1d``."""
    return text.rlike(_DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Parse a double, allowing surrounding whitespace, a sign, a fraction and an exponent."""
    return when(is_decimal(text), text.try_cast(DOUBLE))


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date. A missing month or day defaults to 1, and a trailing time is ignored."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(DATE))


def cast_text(text: Column, kind: DataType) -> Column:
    """Cast a string column to the given data type."""
    if kind == TEXT:
        return text
    if kind in (INT, LONG):
        return to_int(text, kind)
    if kind == DOUBLE:
        return to_double(text)
    if kind == DATE:
        return to_date(text)
    raise ValueError(f"no conversion from text to {kind.simpleString()}")
