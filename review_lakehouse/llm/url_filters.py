"""URL allowlist and blocklist matching, using an inverted index to avoid testing every rule on every URL.

Patterns use Adblock-style syntax and are matched against the part of the URL after ``://``:

* leading ``||``: anchors to the start of the host, allowing any subdomain;
* trailing ``|``: anchors to the end of the URL;
* ``*``: matches any characters;
* ``^``: matches a separator such as ``/``, ``?`` or ``:``, or the end of the URL.

A token is a run of ASCII letters and digits. A URL can only match a rule if it contains every complete
token in the pattern. Each rule is therefore indexed by its token that occurs in the fewest URLs. URLs are
joined to the index on their tokens, and only the candidate rules' regular expressions are evaluated.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    substr,
    translate,
    when,
)
from pyspark.sql.types import StructType

from review_lakehouse.llm.expressions import sanitize_text
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize
from review_lakehouse.sources.tables import create_dataframe

ALLOW, BLOCK = "allow", "block"

# Sentinel token added to every URL. It is the join key for rules with no complete token.
_ANY_URL = ""


def site_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build rules from (action, host, path prefix) tuples. Each applies to the host and its subdomains."""
    rows = [
        (host + path, action, f"||{host}{path or '^'}") for action, host, path in rules
    ]
    return create_dataframe(
        spark, rows, StructType.fromDDL("rule string, action string, pattern string")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page.

    ``rules`` has columns ``rule`` (the name), ``action`` and ``pattern``, and may be of any size. The
    matching rule with the most literal characters takes precedence; ties go to ``block``, then to the name
    that sorts last. If no rule matches, the rule is null and the verdict is ``default``. Rules without a
    pattern or an action are ignored.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased. The
    path follows up to ``?``, ``#`` or the end, and keeps its case. Both are empty if the URL is null or
    has no ``://``. Rows with the same id and URL are deduplicated.
    """
    addresses = pages.select(
        col(id_column).alias("id"),
        _extract_address(sanitize_text(url_column)).alias("address"),
    )
    tokens = array_distinct(regexp_extract_all("address", lit("[A-Za-z0-9]+"), 0))
    url_tokens = addresses.withColumn("token", explode(array_append(tokens, _ANY_URL)))

    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens.select("token")), ["token"], "left"
    )
    is_match = regexp_instr("address", col("regex")) > 0
    evaluated = candidates.select(
        "id",
        "address",
        "token",
        when(is_match, struct("length", "action", "rule")).alias("fit"),
    )
    matches_and_sentinels = evaluated.filter(
        (col("token") == _ANY_URL) | col("fit").isNotNull()
    )
    best_matches = matches_and_sentinels.groupBy("id", "address").agg(
        F.max("fit").alias("best")
    )
    return best_matches.select(
        col("id").alias(id_column),
        regexp_extract("address", "^[^/?#]*", 0).alias("host"),
        regexp_extract("address", "^[^/?#]*([^?#]*)", 1).alias("path"),
        "best.rule",
        coalesce("best.action", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, its literal ``length`` and its rarest ``token`` as the index key.

    ``url_tokens`` has one row per token per URL. Frequency ties go to the longest token.
    """
    rule_tokens = materialize(_compile_rules(rules), "rule-tokens")
    matched_tokens = lookup_join(
        url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
    )
    token_counts = materialize(matched_tokens.groupBy("token").count(), "token-counts")
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    tokens_by_rule = lookup_join(rule_tokens, token_counts, ["token"], "left").groupBy(
        "rule", "action", "regex", "length"
    )
    return materialize(
        tokens_by_rule.agg(min_by("token", sort_key).alias("token")), "rule-index"
    )


def _extract_address(url: Column) -> Column:
    return _lowercase_host(regexp_extract(url, "(?s)://(.*)", 1))


def _lowercase_host(address: Column) -> Column:
    host = regexp_extract(address, "^[^/?#]*", 0)
    return concat(
        translate(host, ascii_uppercase, ascii_lowercase),
        substr(address, length(host) + 1),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile patterns to regular expressions, returning one row per rule and candidate index token."""
    has_host_anchor = col("pattern").startswith("||")
    has_end_anchor = col("pattern").endswith("|")
    body = regexp_replace("pattern", r"^\|\||\|\z", "")
    body = when(has_host_anchor, _lowercase_host(body)).otherwise(body)

    escaped = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    expanded = replace(
        replace(escaped, lit("^"), lit(r"(?:[^\w.%-]|\z)")), lit("*"), lit(".*")
    )
    regex = concat_ws(
        "",
        lit("(?s)"),
        when(has_host_anchor, r"^(?:[^/?#]*\.)?"),
        expanded,
        when(has_end_anchor, r"\z"),
    )

    padded = concat(
        when(has_host_anchor, "^").otherwise("*"),
        body,
        when(has_end_anchor, "^").otherwise("*"),
    )
    complete_tokens = regexp_extract_all(
        padded, lit("(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"), 0
    )
    rule_tokens = rules.filter(
        (col("pattern") != "") & col("action").isNotNull()
    ).select(
        "rule",
        "action",
        regex.alias("regex"),
        length(translate(body, "*^", "")).alias("length"),
        explode_outer(complete_tokens).alias("token"),
    )
    return rule_tokens.fillna({"token": _ANY_URL})
