"""Column helpers for the unquoted TSV format shared by export files and topic messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    explode_outer,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    sha2,
    split,
    unhex,
)

TAB = "\t"


def utf8_text(col_name: str) -> Column:
    """Decode a binary column as UTF-8. Invalid bytes become U+FFFD."""
    return make_valid_utf8(F.col(col_name).cast("string"))


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields, keeping empty ones. Any remainder is one extra element.

    Returns a generator expression that yields a single array and must be selected as a top-level column.
    The generator blocks predicate pushdown, which would repeat the split for every filter on the fields.
    """
    return explode_outer(array(split(line, TAB, num_fields + 1)))


def field_count(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(TAB))) + 1


def join_fields(col_names: Sequence[str]) -> Column:
    """Concatenate columns into a TSV line. Nulls become empty fields to preserve field positions."""
    return array_join(
        array(*(F.col(name).cast("string") for name in col_names)), TAB, ""
    )


def row_digest(col_names: Sequence[str]) -> Column:
    """Compute a SHA-256 hash of the columns. Value lengths are included to make the encoding unambiguous."""
    string_cols = [F.col(name).cast("string") for name in col_names]
    lengths = [coalesce(octet_length(col), lit(-1)) for col in string_cols]
    return unhex(sha2(concat_ws(TAB, *lengths, *string_cols), 256))


def contains_separator(col_names: Sequence[str]) -> Column:
    """Check whether any column contains a tab or line break, which unquoted TSV cannot represent."""
    return concat_ws("", *col_names).rlike(r"[\t\r\n]")


def all_non_empty(*col_names: str) -> Column:
    """Check that all given string columns are non-null and non-empty. Never null; supports predicate pushdown."""
    condition = lit(True)
    for name in col_names:
        condition &= F.col(name).isNotNull() & (F.col(name) != "")
    return condition
