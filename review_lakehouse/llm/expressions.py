"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def extract_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def window_hash(items: Column, start: Column, width: Column | int) -> Column:
    """Hash up to ``width`` array elements from the zero-based index ``start``."""
    return xxhash64(F.slice(items, start + 1, width))


def deterministic_uniform(value: Column | str) -> Column:
    """Hash ``value`` to a pseudorandom number in [0, 1), so that retries produce the same result."""
    return shiftrightunsigned(xxhash64(value), 11) / float(1 << 53)
