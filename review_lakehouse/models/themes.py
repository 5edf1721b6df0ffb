"""Extract recurring complaint themes by comparing complaints with other reviews.

A unigram or bigram is a complaint marker if its log odds ratio between complaints and other reviews
has a high z-score (Monroe, Colaresi and Quinn, "Fightin' Words", 2008). In each clause of a complaint,
the span from the subject through the marker words is extracted as a *statement*. For example,
"honestly the charger overheats in daily use" yields "charger overheats".

A theme groups the statements about one subject. Subjects that often appear consecutively in
complaints, such as "charger" and "power pack", are treated as synonyms and share a theme.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lead,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from review_lakehouse.functions.reviews import has_valid_rating, plain_text
from review_lakehouse.operators.components import connected_components
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.operators.ranking import add_global_row_number, top_k_per_group
from review_lakehouse.operators.sizing import TEXT_BYTES_PER_TASK, repartition_if_small
from review_lakehouse.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from review_lakehouse.sources.storage import materialize

THEME_WEIGHT = build_schema(
    product_category=TEXT,
    theme_no=INT,
    theme=TEXT,
    phrases=TEXT,
    complaint_count=LONG,
    mention_count=LONG,
    weight=DOUBLE,
)

MAX_COMPLAINT_RATING = 2
NO_THEME = "(no theme)"

_WORD_PATTERN = r"[\p{L}\p{N}]++(?:['-]\p{L}++)?"
_CLAUSE_END_PATTERN = r"[.,;:!?()\n]+| and | but "
# Words that introduce the subject of a clause.
_DETERMINERS = ("the", "this", "that", "these", "those", "my", "our", "its", "their")

_REVIEW_GROUPS = ("complaints", "others")
_MIN_ODDS_RATIO = 3.0
_MIN_Z_SCORE = 3.0
_COLLOCATION_THRESHOLD = 0.8


def complaint_themes(
    reviews: DataFrame, min_complaints: int = 3, max_phrases: int = 10
) -> DataFrame:
    """Return the share of one- and two-star reviews in each category that mention each theme found there.

    Every subject in at least ``min_complaints`` complaints gets a theme. Themes are numbered by descending
    mention count and named after their most frequent statement; ``phrases`` lists the top ``max_phrases``
    statements. A review may mention several themes. Reviews that mention none are counted under theme 0.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokenised = repartition_if_small(
        reviews.filter(has_valid_rating()), TEXT_BYTES_PER_TASK
    ).select(
        "product_category",
        (col("star_rating") <= MAX_COMPLAINT_RATING).alias("is_complaint"),
        transform(split(plain_text(), _CLAUSE_END_PATTERN), _tokenise_clause).alias(
            "clauses"
        ),
    )
    indexed = tokenised.filter("is_complaint").withColumn(
        "review", monotonically_increasing_id()
    )
    complaints = materialize(indexed, "complaints")
    statements = materialize(
        _extract_statements(
            complaints, _build_lexicon(tokenised, stop_words), stop_words
        ),
        "statements",
    )
    mentions = materialize(
        lookup_join(
            statements, _cluster_subjects(statements, min_complaints), ["subject"]
        ),
        "mentions",
    )

    # Wrap the category in a struct to make the join key null-safe.
    categorised = complaints.select(
        "review", struct("product_category").alias("category")
    )
    totals = materialize(
        categorised.groupBy("category").agg(count("*").alias("complaint_count")),
        "categories",
    )
    review_themes = categorised.join(
        mentions.select("review", "root").distinct(), "review", "left"
    )
    counts = materialize(
        review_themes.groupBy("category", "root").agg(
            count("*").alias("mention_count")
        ),
        "counts",
    )
    weights = lookup_join(
        lookup_join(counts, totals, ["category"]),
        _label_themes(mentions, max_phrases),
        ["root"],
        "left",
    )
    weights = weights.select(
        "*",
        "category.*",
        (col("mention_count") / col("complaint_count")).alias("weight"),
    )
    return materialize(
        weights.fillna({"theme_no": 0, "theme": NO_THEME}).select(*THEME_WEIGHT.names),
        "theme-weights",
    )


def _tokenise_clause(clause: Column) -> Column:
    return regexp_extract_all(clause, lit(_WORD_PATTERN), 0)


def _is_subject_start(word: Column, pos: Column) -> Column:
    """Check if a word introduces a subject. Mid-clause "a"/"an" usually starts a predicate ("is a letdown") instead."""
    return word.isin(*_DETERMINERS) | (word.isin("a", "an") & (pos == 0))


def _bigrams(words: Column) -> Column:
    """Return the space-separated bigram ending at each word, padding the first with an empty string."""
    previous = F.slice(array_prepend(words, ""), 1, size(words))
    return zip_with(
        previous, words, lambda first, second: concat(first, lit(" "), second)
    )


def _build_lexicon(tokenised: DataFrame, stop_words: list[str]) -> DataFrame:
    """Return each bigram (``pair``) whose second word is a marker in context (``marked``) or that is a ``compound``.

    Two words are a collocation if one mostly occurs with the other. If that holds in non-complaint reviews
    too, they form a compound, like "power pack". Each term is counted once per review.
    """
    review_terms = flatten(
        transform("clauses", lambda words: concat(words, _bigrams(words)))
    )
    counts = [
        count_if(col("is_complaint") == (group == "complaints")).alias(group)
        for group in _REVIEW_GROUPS
    ]
    terms = tokenised.select(
        "is_complaint", explode(array_distinct(review_terms)).alias("term")
    ).groupBy("term")
    totals = tokenised.agg(*counts).first()

    # The term's 2x2 contingency table, with 0.5 added to each cell (Haldane-Anscombe correction).
    (a, b), (c, d) = (
        (col(group) + 0.5, totals[group] - col(group) + 0.5) for group in _REVIEW_GROUPS
    )
    odds_ratio = a * d / (b * c)
    z_score = log(odds_ratio) / sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    is_marker = (odds_ratio >= _MIN_ODDS_RATIO) & (z_score >= _MIN_Z_SCORE)
    terms = (
        terms.agg(*counts)
        .filter("complaints > 1")
        .select("term", struct(*_REVIEW_GROUPS, is_marker.alias("marks")))
    )
    terms = materialize(terms.toDF("pair", "both"), "terms")

    parts = split("pair", " ")
    bigrams = terms.filter(col("pair").contains(" ")).withColumns(
        {"first": parts[0], "second": get(parts, 1)}
    )
    for word_col, stats_col in (("first", "left"), ("second", "right")):
        bigrams = lookup_join(
            bigrams, terms.toDF(word_col, stats_col), [word_col], "left"
        )

    def is_marker_word(word_col: str, stats_col: str) -> Column:
        return (col(f"{stats_col}.marks") & ~col(word_col).isin(stop_words)).eqNullSafe(
            True
        )

    def is_mostly_in_bigram(stats_col: str, group: str = "complaints") -> Column:
        return col(f"both.{group}") > _COLLOCATION_THRESHOLD * col(
            f"{stats_col}.{group}"
        )

    def is_collocation(group: str) -> Column:
        return (col("first") != "") & (
            is_mostly_in_bigram("left", group) | is_mostly_in_bigram("right", group)
        )

    # Any bigram that starts with a marker also scores as one, so require it to be a collocation.
    is_informative = is_collocation("complaints") | is_marker_word("second", "both")
    is_marker_bigram = col("both.marks") & when(
        is_marker_word("first", "left"), is_mostly_in_bigram("left")
    ).otherwise(is_informative)
    is_compound = (
        is_collocation("complaints")
        & is_collocation("others")
        & ~col("second").isin(stop_words)
    )
    flagged = bigrams.select(
        "pair",
        (is_marker_word("second", "right") | is_marker_bigram).alias("marked"),
        is_compound.alias("compound"),
    )
    return materialize(flagged.filter("marked OR compound"), "lexicon")


def _extract_statements(
    complaints: DataFrame, lexicon: DataFrame, stop_words: list[str]
) -> DataFrame:
    """Extract the ``statement`` and ``subject`` from each ``clause`` of a ``review`` that contains marker words."""
    clauses = complaints.select(
        "review", posexplode("clauses").alias("clause", "words")
    )
    bigrams = clauses.select(
        "review", "clause", posexplode(_bigrams(col("words"))).alias("at", "pair")
    )
    spans = lookup_join(bigrams, lexicon, ["pair"]).groupBy("review", "clause")
    spans = spans.agg(
        F.min(when(col("marked"), col("at"))).alias("first_mark"),
        F.max(when(col("marked"), col("at"))).alias("last_mark"),
        collect_list(when(col("compound"), col("at"))).alias("bonds"),
    )
    prefix = F.slice("words", 1, col("first_mark"))
    start_positions = transform(
        prefix, lambda word, pos: when(_is_subject_start(word, pos), pos + 1)
    )
    start = col("start")
    ends_with_determiner = (
        get("words", col("last_mark")).isin("a", "an", *_DETERMINERS).cast("int")
    )
    statement = F.slice(
        "words", start + 1, col("last_mark") + ends_with_determiner - start + 1
    )
    content_positions = transform(
        statement, lambda word, pos: when(~word.isin(stop_words), pos)
    )
    subject_start = start + coalesce(array_min(content_positions), lit(0))
    subject = F.slice(
        "words",
        subject_start + 1,
        when(array_contains("bonds", subject_start + 1), 2).otherwise(1),
    )
    return (
        clauses.join(spans.dropna(subset="first_mark"), ["review", "clause"])
        .withColumn("start", coalesce(array_max(start_positions), lit(0)))
        .select(
            "review", "clause", array_join(statement, " "), array_join(subject, " ")
        )
        .toDF("review", "clause", "statement", "subject")
    )


def _cluster_subjects(statements: DataFrame, min_complaints: int) -> DataFrame:
    """Map each recurring ``subject`` to the ``root`` subject that identifies its theme.

    Two subjects are linked if they are adjacent far more often than expected by chance, and at least half
    as often as each is adjacent to its most frequent neighbour.
    """
    subjects = statements.groupBy("subject").agg(
        count_distinct("review").alias("reviews")
    )
    subjects = subjects.filter(col("reviews") >= min_complaints).select("subject")

    next_subject = lead("subject").over(Window.partitionBy("review").orderBy("clause"))
    pairs = statements.select("review", "subject", next_subject.alias("other")).filter(
        "subject != other"
    )
    symmetric_pairs = pairs.union(pairs.select("review", "other", "subject")).distinct()
    pairs = materialize(
        symmetric_pairs.groupBy("subject", "other").count(), "subject-steps"
    )
    total = pairs.agg(F.sum("count")).first()[0]
    subject_stats = pairs.groupBy("subject").agg(
        struct(F.sum("count").alias("all"), F.max("count").alias("most"))
    )
    subject_stats = materialize(subject_stats.toDF("subject", "one"), "subject-totals")
    pairs = lookup_join(
        lookup_join(pairs, subject_stats, ["subject"]),
        subject_stats.toDF("other", "two"),
        ["other"],
    )

    observed = col("count")
    expected = col("one.all") / lit(total) * col("two.all")
    is_significant = observed >= _MIN_ODDS_RATIO * expected + _MIN_Z_SCORE * sqrt(
        expected + 1
    )
    edges = pairs.filter(
        is_significant & (2 * observed >= greatest("one.most", "two.most"))
    )
    roots = connected_components(edges.select("subject", "other")).toDF(
        "subject", "root"
    )
    clustered = subjects.join(roots, "subject", "left").withColumn(
        "root", coalesce("root", "subject")
    )
    return materialize(clustered, "themes")


def _label_themes(mentions: DataFrame, max_phrases: int) -> DataFrame:
    """Return the ``theme_no``, ``theme`` and ``phrases`` for each ``root``."""
    review_count = count_distinct("review").alias("reviews")
    # Rank multi-word statements first, since a single word may name the subject but not the problem.
    multiword_first = desc(col("statement").contains(" "))
    counts = mentions.groupBy("root", "statement").agg(review_count)
    top_statements = top_k_per_group(
        counts, ["root"], [multiword_first, desc("reviews"), "statement"], max_phrases
    ).groupBy("root")
    sorted_phrases = sort_array(collect_list(struct("place", "statement")))["statement"]
    labels = top_statements.agg(
        sorted_phrases[0].alias("theme"),
        array_join(sorted_phrases, ", ").alias("phrases"),
    )
    labels = materialize(
        labels.join(mentions.groupBy("root").agg(review_count), "root"), "theme-names"
    )
    ranked = add_global_row_number(
        labels, [desc("reviews"), "root"], ["root", "theme", "phrases"]
    )
    return materialize(
        ranked.withColumn("theme_no", col("place").cast("int")), "theme-names"
    )
