"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

A text's template replaces each number, name, unit and personal pronoun with a typed placeholder, or slot.
Sliding windows (n-grams) over the documents' templates and literal words are hash-joined to those of the items.
Aligned windows form a passage. A passage counts as a re-parameterised item only if its slots are
consistent: each item value maps to a single replacement, and distinct names never map to the same name.

Only built-in DataFrame functions are used. The corpus is scanned map-side, and only matches are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    least,
    left,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from review_lakehouse.llm.expressions import indices, sanitize_text, window_hash
from review_lakehouse.llm.narrow_joins import join_narrow
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize

_NUMBER, _NAME, _UNIT, _PRONOUN = range(4)

# Matches a word, a number with its separators, or a unit symbol.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*|[0-9]+(?:[.,:/][0-9]+)*+|[%°\p{Sc}]"

# English slot vocabularies, plus common sentence starters that must not be classified as names.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion"""
_UNIT_SIGNS = (
    "% ° $ € £ ¥ mm cm km mg kg ml lb lbs oz ft mph kph percent inch inches foot feet"
)
_UNIT_WORDS = """second minute hour day week month year millimeter centimeter meter kilometer millimetre centimetre
    metre kilometre yard mile gram kilogram ounce pound ton tonne liter litre milliliter cup pint quart gallon
    cent dollar euro degree"""
_PRONOUNS = "he she him her his hers himself herself"
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can did do does each every find for from given
    how if in is it let many of on so suppose that the then there these they this to was we what when where which
    while who why with you"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Matching windows of ``window`` tokens must cover ``least_tokens`` of the item, or all of a shorter item.
    An item shorter than ``window`` is a single window, and items shorter than ``shortest_item`` are ignored.
    A window with fewer than ``least_fixed_words`` non-slot words requires an exact match.

    Each broadcast is limited to about ``keys_per_scan`` hashes, so larger benchmarks take several scans.
    """

    window: int = 8
    least_tokens: int = 13
    shortest_item: int = 5
    least_fixed_words: int = 3
    keys_per_scan: int = 4_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    ``coverage`` is the fraction of the item's tokens that matched, and ``reparameterised`` is true if any of
    them differ. Case, punctuation and whitespace are ignored. Null and empty texts never match, rows with
    the same id count as one document or item, and documents with a null id are skipped.
    """
    items_df = benchmark.select("item_id", sanitize_text("text").alias("text"))
    index_df = materialize(_item_windows(items_df, matching), "benchmark-windows")
    texts_df = documents.select(
        col(id_column).alias("id"), sanitize_text(text).alias("text")
    ).filter(col("id").isNotNull())
    matches_df = lookup_join(
        _matching_windows(texts_df, index_df, matching), index_df, ["key"]
    )

    overlaps = _covered_tokens(matches_df).groupBy("id", "item_id", "item_tokens")
    overlaps = overlaps.agg(
        size(collect_set("token")).alias("covered"), F.max("altered").alias("altered")
    )
    contaminated_df = overlaps.filter(
        col("covered") >= least("item_tokens", lit(matching.least_tokens))
    )
    return contaminated_df.groupBy(col("id").alias(id_column), "item_id").agg(
        F.max(col("covered") / col("item_tokens")).alias("coverage"),
        F.max("altered").alias("reparameterised"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each input row's id, ``contaminated``, ``n_items``, maximum ``coverage`` and ``reparameterised``."""
    matches = find_contamination(
        documents, benchmark, id_column, text, matching
    ).groupBy(id_column)
    matches = matches.agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    flagged_df = lookup_join(
        documents.select(id_column),
        materialize(matches, "contaminated"),
        [id_column],
        "left",
    )
    return flagged_df.fillna(
        {"contaminated": False, "n_items": 0, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns."""
    matched_ids_df = (
        find_contamination(documents, benchmark, id_column, text, matching)
        .select(id_column)
        .distinct()
    )
    return join_narrow(documents, matched_ids_df, [id_column], "left_anti").select(
        documents["*"]
    )


def _slot_type(token: Column, word: Column) -> Column:
    """Return the token's slot type, or null for a fixed word.

    ``word`` is the token in upper case, which unlike lower case equates ß and SS.
    """

    def is_in(*word_lists: str) -> Column:
        return word.isin(" ".join(word_lists).upper().split())

    is_capitalized = (left(token, lit(1)) == left(word, lit(1))) & (token != word)
    return (
        when(((word >= "0") & (word < ":")) | is_in(_NUMBER_WORDS), _NUMBER)
        .when(
            is_in(
                _UNIT_SIGNS, _UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS.split())
            ),
            _UNIT,
        )
        .when(is_in(_PRONOUNS), _PRONOUN)
        .when(is_capitalized & ~is_in(_SENTENCE_STARTERS), _NAME)
    )


def _word_and_template_hashes(texts_df: DataFrame) -> DataFrame:
    """Return two rows per text, each with ``words`` and ``slots``: word ``hashes`` and template ``hashes``."""
    tokens_df = texts_df.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    words_df = tokens_df.withColumn("words", transform("tokens", upper))
    tagged_df = words_df.withColumns(
        {
            "slots": zip_with("tokens", "words", _slot_type),
            "plain": transform("words", lambda w: xxhash64(w)),
        }
    )
    template = zip_with(
        "slots", "plain", lambda slot, word: coalesce(slot.cast("bigint"), word)
    )
    passthrough_cols = [*texts_df.drop("text").columns, "words", "slots"]
    hashes_df = tagged_df.select(
        *passthrough_cols, array("plain", template).alias("views")
    )
    return hashes_df.select(
        *passthrough_cols, posexplode_outer("views").alias("is_template", "hashes")
    )


def _item_windows(items_df: DataFrame, matching: MatchConfig) -> DataFrame:
    hashes_df = _word_and_template_hashes(items_df).withColumn(
        "item_tokens", size("words")
    )
    width = least("item_tokens", lit(matching.window))
    n_windows = when(
        col("item_tokens") >= matching.shortest_item, col("item_tokens") - width + 1
    )
    windows_df = hashes_df.withColumn("offset", explode(indices(n_windows))).select(
        "item_id",
        "item_tokens",
        "offset",
        "is_template",
        window_hash(col("hashes"), col("offset"), width).alias("key"),
        F.slice("words", col("offset") + 1, width).alias("original"),
        F.slice("slots", col("offset") + 1, width).alias("slot"),
    )
    has_min_fixed_words = size(F.filter("slot", isnull)) >= matching.least_fixed_words
    return (
        windows_df.filter((col("is_template") == 0) | has_min_fixed_words)
        .drop("is_template")
        .distinct()
    )


def _matching_windows(
    texts_df: DataFrame, index_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``position``, ``key`` and ``found`` words of each document window whose key is in the index."""
    n_keys, widths = index_df.agg(count("*"), collect_set(size("original"))).first()
    position = col("position")
    width = col("width")
    windows_df = (
        _word_and_template_hashes(texts_df)
        .withColumn("width", explode(lit(sorted(widths) or [matching.window])))
        .withColumn("position", explode(indices(size("hashes") - width + 1)))
        .select(
            "id",
            "position",
            window_hash(col("hashes"), position, width).alias("key"),
            F.slice("words", position + 1, width).alias("found"),
        )
    )
    n_shards = n_keys // matching.keys_per_scan + 1
    shards = (
        index_df.filter(pmod("key", lit(n_shards)) == idx).select("key")
        for idx in range(n_shards)
    )
    hits = (
        materialize(
            windows_df.join(broadcast(shard), "key", "left_semi"), "window-hits"
        )
        for shard in shards
    )
    return reduce(DataFrame.union, hits)


def _covered_tokens(matches_df: DataFrame) -> DataFrame:
    """Return each item ``token`` covered by a passage. If its slots are inconsistent, only exact matches count.

    The arrays aggregated per passage are bounded by the item length, regardless of document size.
    """

    def collect_distinct(values: Column) -> Column:
        return array_distinct(flatten(collect_set(values)))

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    def normalize_binding(pair: Column) -> Column:
        """Return a slot's item and document values, with units normalized to the singular."""
        suffix = when(pair["slot"] == _UNIT, "S").otherwise("")
        values = (
            rtrim(pair[side], suffix).alias(side) for side in ("original", "found")
        )
        return struct(pair["slot"].alias("slot"), *values)

    token_indices = sequence("offset", col("offset") + size("original") - 1)
    is_exact_match = col("original") == col("found")
    slot_pairs = F.filter(
        arrays_zip("slot", "original", "found"), lambda pair: pair["slot"] != _PRONOUN
    )
    passages_df = matches_df.groupBy(
        "id", "item_id", "item_tokens", col("position") - col("offset")
    ).agg(
        collect_distinct(token_indices).alias("tokens"),
        collect_distinct(when(is_exact_match, token_indices)).alias("unchanged"),
        collect_distinct(transform(slot_pairs, normalize_binding)).alias("bindings"),
        F.max(~is_exact_match).alias("altered"),
    )
    name_bindings = F.filter("bindings", lambda pair: pair["slot"] == _NAME)
    is_consistent = all_distinct(col("bindings.original")) & all_distinct(
        name_bindings["found"]
    )
    return passages_df.select(
        "id",
        "item_id",
        "item_tokens",
        (is_consistent & col("altered")).alias("altered"),
        explode(when(is_consistent, col("tokens")).otherwise(col("unchanged"))).alias(
            "token"
        ),
    )
