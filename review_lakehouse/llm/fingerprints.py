"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

The hashes are a uniform sample of the distinct shingles, drawn consistently across texts (Broder, 1997).
Fingerprints can therefore be compared and merged, and their density estimates the shingle cardinality
(Beyer et al., 2007). All results are exact for texts with fewer than k distinct shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    greatest,
    least,
    lit,
    lpad,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from review_lakehouse.llm.expressions import (
    indices,
    let,
    sanitize_text,
    window_hash,
    extract_words,
)

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomK:
    """Column expressions for fingerprints, stored as ascending arrays of up to ``size`` hashes.

    A text shorter than ``shingle_words`` words forms one shingle. Null text or text without words has an
    empty fingerprint. Case and punctuation are ignored. Estimation error is at most about 1/sqrt(``size``).
    """

    size: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        def hash_shingles(words: Column) -> Column:
            count = greatest(
                F.size(words) - self.shingle_words + 1, least(F.size(words), lit(1))
            )
            return transform(
                indices(count),
                lambda start: window_hash(words, start, self.shingle_words),
            )

        word_hashes = transform(
            extract_words(sanitize_text(text)), lambda word: xxhash64(word)
        )
        return self._smallest(let(word_hashes, hash_shingles))

    def merge(self, *fingerprints: Column) -> Column:
        """Return the fingerprint of the union of the inputs' shingle sets."""
        return self._smallest(concat(*fingerprints))

    def merge_parts(
        self, parts: DataFrame, key: str, fingerprint: str = "fingerprint"
    ) -> DataFrame:
        """Merge ``fingerprint`` values by ``key``. Null keys form one group, and null fingerprints count as empty.

        If the parts overlap by ``shingle_words`` - 1 words, the result equals the fingerprint of the full text.
        Each task emits at most ``size`` hashes per key, regardless of how many parts the key has.
        """
        hashes = parts.select(
            col(key).alias("key"), explode_outer(fingerprint).alias("hash")
        ).distinct()
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(col("place") <= self.size)
        return (
            bottom_k.groupBy("key")
            .agg(sort_array(collect_list("hash")))
            .toDF(key, fingerprint)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of the two shingle sets. Return 1 if both fingerprints are empty."""
        intersection_size = F.size(array_intersect(left, right))
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return coalesce(try_divide(intersection_size, union_size), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that occur in ``whole``. Return 1 if ``part`` is empty.

        Return null if ``part`` is so much smaller that none of its hashes fall in the range ``whole`` covers.
        """
        fraction = try_divide(
            F.size(array_intersect(part, whole)), self._comparable(part, whole)
        )
        return when(F.size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, fingerprint: Column) -> Column:
        hash_range_fraction = (array_max(fingerprint) / _MAX_HASH + 1) / 2
        estimate = try_divide(lit(self.size - 1), hash_range_fraction)
        return when(F.size(fingerprint) < self.size, F.size(fingerprint)).otherwise(
            estimate
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.size)

    def _comparable(self, left: Column, right: Column) -> Column:
        """Count the hashes of ``left`` within the range where ``right`` retains every hash of its text."""
        limit = when(F.size(right) < self.size, _MAX_HASH).otherwise(array_max(right))
        operands = struct(left.alias("hashes"), limit.alias("limit"))
        return let(
            operands,
            lambda args: F.size(
                F.filter(args["hashes"], lambda value: value <= args["limit"])
            ),
        )


def fingerprint_documents(
    documents: DataFrame, text: str = "text", scheme: BottomK = BottomK()
) -> DataFrame:
    """Add ``fingerprint`` and the estimated ``distinct_shingles`` count, without a shuffle."""
    fingerprinted = documents.withColumn("fingerprint", scheme.sketch(text))
    return fingerprinted.withColumn(
        "distinct_shingles", scheme.distinct_shingles(col("fingerprint"))
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return array_join(
        transform(fingerprint, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )
