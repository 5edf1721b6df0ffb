"""Detect each file's licence, either declared in the file or inherited from the nearest licence file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams.
Terms used by fewer licences get more weight, so names and versions dominate common legal wording.
Only DataFrame functions are used, and the notices are the only text that is shuffled.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from review_lakehouse.llm.expressions import indices, let, sanitize_text, extract_words
from review_lakehouse.llm.license_templates import RIGHTS_RESERVED, standard_templates
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize

UNRECOGNISED = "NOASSERTION"

# The pattern for licence file names, and the keyword stems that identify notice lines.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "creative commons",
    "permi",
    "warrant",
    "distribut",
    "liab",
    "software",
)
# IDF for out-of-vocabulary terms, which only lower a passage's similarity to every template.
_UNKNOWN_TERM_IDF = 1.0
_WHOLE_NOTICE = -1


def scan_licenses(
    files: DataFrame,
    id_column: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: DataFrame | None = None,
    threshold: float = 0.6,
) -> DataFrame:
    """Return the id, ``path``, ``license``, ``similarity``, ``license_path`` and ``inherited`` for each row.

    A notice may appear anywhere in the text. The full notice takes precedence, then its lines in order,
    and a match requires a cosine similarity of at least ``threshold``. A file with no declared licence
    inherits from the nearest licence file in its own or an ancestor folder. An unrecognised licence file
    is reported as ``NOASSERTION`` and still overrides those higher up. If nothing applies, the licence is
    null. Any licence in the same file overrides a bare "all rights reserved". Ties are broken alphabetically.

    Paths use ``/``. Files with a null path are excluded from inheritance, and null text declares no licence.
    Rows with the same id and path get the same result. ``templates`` has ``license`` and ``text`` columns,
    with any number of rows per licence, and defaults to :func:`standard_templates`. A licence without a
    template may be misclassified as a closely related one, with a lower similarity.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    file_key = struct(col(id_column).alias("id"), col(path).alias("path")).alias("file")
    declared = _detect_declared_licenses(
        files.select(file_key, lower(sanitize_text(text)).alias("text")),
        templates,
        threshold,
    )

    listing = lookup_join(files.select(file_key), declared, ["file"], "left")
    listing = materialize(
        listing.withColumn("folder", regexp_extract("file.path", "(?s)^.*/", 0)),
        "listing",
    )
    resolved = lookup_join(
        listing, _resolve_folder_licenses(listing), ["folder"], "left"
    )
    is_inherited = (
        col("stated").isNull()
        & col("above").isNotNull()
        & (col("above.path") != col("file.path"))
    )
    effective_license = coalesce("stated", "above")
    return resolved.select(
        col("file.id").alias(id_column),
        "file.path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        effective_license["path"].alias("license_path"),
        is_inherited.alias("inherited"),
    )


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the declared licence (``stated``) of each matching ``file``. Duplicate passages are scored once."""
    passages = materialize(
        _extract_passages(files).withColumn("passage", xxhash64("text")), "notices"
    )
    scored = _match_best_templates(
        passages.select("passage", "text").distinct(), templates
    )
    matched = materialize(
        scored.filter(col("similarity") >= threshold), "recognised-notices"
    )
    sort_key = struct(
        col("license") == RIGHTS_RESERVED, "line", -col("similarity"), "license"
    )
    best_match = min_by(struct("license", "similarity", "file.path"), sort_key).alias(
        "stated"
    )
    return materialize(
        lookup_join(passages, matched, ["passage"]).groupBy("file").agg(best_match),
        "stated-licenses",
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's full notice, plus each keyword ``line`` both alone and joined with the next line."""

    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, _LICENSE_KEYWORDS))

    def make_passage(line_index: Column, text: Column) -> Column:
        return struct(line_index.alias("line"), text.alias("text"))

    def with_next_line(entry: Column) -> Column:
        return make_passage(
            entry["line"],
            concat_ws(" ", entry["text"], get("lines", entry["line"] + 1)),
        )

    with_lines = files.filter(let(col("text"), has_keyword)).withColumn(
        "lines", split("text", "\n")
    )
    indexed_lines = transform(
        "lines", lambda text, line_index: make_passage(line_index, text)
    )
    candidates = with_lines.withColumn(
        "cued", F.filter(indexed_lines, lambda entry: has_keyword(entry["text"]))
    )
    notice = when(col("file.path").rlike(_LICENSE_FILE_PATTERN), col("text")).otherwise(
        array_join("cued.text", " ")
    )
    passages = concat(
        array(make_passage(lit(_WHOLE_NOTICE), notice)),
        "cued",
        transform("cued", with_next_line),
    )
    return candidates.select("file", inline(passages))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency, ``tf`` = 1 + ln(count), for each ``term`` in each text."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(
            indices(size(words) - 1), lambda i: concat_ws(" ", F.slice(words, i + 1, 2))
        )
        return concat(words, bigrams)

    terms = texts.select(
        *keys, explode(let(extract_words(col("text")), with_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _inverted_index(templates: DataFrame) -> DataFrame:
    """Return each term's ``idf`` and ``postings``, its L2-normalised weight in each template containing it."""
    templates = (
        templates.select(
            "license", "text", xxhash64("license", "text").alias("template")
        )
        .dropna()
        .distinct()
    )
    license_count = templates.select("license").distinct().count()
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    terms = _term_frequencies(templates, "license", "template").withColumn(
        "idf", log((license_count + 1) / doc_freq)
    )
    weight = col("tf") * col("idf")
    terms = terms.withColumn(
        "weight", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    postings = collect_list(struct("license", "template", "weight")).alias("postings")
    return materialize(terms.groupBy("term", "idf").agg(postings), "license-terms")


def _match_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    terms = lookup_join(
        _term_frequencies(passages, "passage"),
        _inverted_index(templates),
        ["term"],
        "left",
    )
    terms = terms.withColumn("own", col("tf") * coalesce("idf", lit(_UNKNOWN_TERM_IDF)))
    norms = terms.groupBy("passage").agg(sqrt(F.sum(col("own") ** 2)).alias("norm"))
    shared_terms = terms.select("passage", "own", inline("postings")).groupBy(
        "passage", "license", "template"
    )
    dot_products = shared_terms.agg(
        F.round(F.sum(col("own") * col("weight")), 9).alias("product")
    )
    best_match = min_by(
        struct("license", "product"), struct(-col("product"), "license")
    ).alias("best")
    scored = dot_products.groupBy("passage").agg(best_match).join(norms, "passage")
    similarity = F.round(col("best.product") / col("norm"), 6)
    return scored.select("passage", "best.license", similarity.alias("similarity"))


def _resolve_folder_licenses(listing: DataFrame) -> DataFrame:
    """Resolve each folder's licence (``above``), if any. Folders, not files, are joined to their ancestors."""
    unrecognised = struct(
        lit(UNRECOGNISED).alias("license"), lit(0.0).alias("similarity"), "file.path"
    )
    file_license = coalesce("stated", unrecognised)
    best_match = min_by(
        file_license, struct(-file_license["similarity"], file_license)
    ).alias("above")
    by_folder = listing.filter(col("file.path").rlike(_LICENSE_FILE_PATTERN)).groupBy(
        col("folder").alias("ancestor")
    )

    depth = explode(indices(size(split("folder", "/"))))
    ancestor = concat_ws("/", F.slice(split("folder", "/"), 1, col("depth")), lit(""))
    folder_ancestors = (
        listing.select("folder")
        .distinct()
        .withColumn("depth", depth)
        .withColumn("ancestor", ancestor)
    )
    licensed = lookup_join(
        folder_ancestors,
        materialize(by_folder.agg(best_match), "licensed-folders"),
        ["ancestor"],
    )
    return materialize(
        licensed.groupBy("folder").agg(max_by("above", "depth").alias("above")),
        "folder-licenses",
    )
