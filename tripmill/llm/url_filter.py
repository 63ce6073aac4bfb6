"""Allow or block URLs using any number of pattern rules, with few regex evaluations per URL.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least
frequent one among the URLs. Joining on a URL's tokens gives its candidate rules, and only those
are evaluated.

Patterns are matched against host, path and query, in the syntax of browser filter lists:

======  ==============================================================
``||``  at the start: matches the given host or any of its subdomains
``*``   any characters
``^``   a separator such as ``/``, ``?`` or ``:``, or the end
``|``   at the end: anchors the match to the end of the URL
======  ==============================================================

Anything else is literal and case-sensitive, so write hosts in lower case. A pattern that starts
with a letter or digit matches only at the start of a token; prefix it with ``*`` to match anywhere.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import broadcast_if_small, store
from tripmill.llm.urls import url_host, url_path, url_query
from tripmill.operators.lookup import join_lookup, unique_column_name

ALLOW, BLOCK = "allow", "block"

# Every URL has this token. Rules without a complete token of their own are indexed under it.
CATCH_ALL_TOKEN = ""

_TOKEN_PATTERN = "[A-Za-z0-9]+"

# A token in a pattern is complete unless a wildcard or an unanchored end could extend it.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from a small set of ``(pattern, action, priority)`` tuples."""
    return spark.createDataFrame(
        list(rules), "pattern string, action string, priority int"
    )


def _wildcard_to_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regex, using atomic groups to avoid catastrophic backtracking."""
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    escaped = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_separators = F.replace(escaped, F.lit("^"), F.lit(r"(?:[^\w.%-]|\z)"))
    atomic_groups = F.replace(with_separators, F.lit("*"), F.lit(")(?>.*?"))
    prefix = (
        F.when(pattern.startswith("||"), r"(?:[^/?]*?\.)??")
        .when(pattern.rlike(f"^{_TOKEN_PATTERN}"), ".*?(?<![A-Za-z0-9])")
        .otherwise(".*?")
    )
    suffix = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return F.concat(F.lit(r"(?s)\A(?>"), prefix, atomic_groups, suffix, F.lit(")"))


def _explode_tokens(text: Column, regex: str) -> Column:
    tokens = F.array_append(
        F.regexp_extract_all(text, F.lit(regex), 0), CATCH_ALL_TOKEN
    )
    return F.explode(F.array_distinct(tokens)).alias("token")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its ``regex`` and its rarest ``token`` among the URLs."""
    valid_rules = rules.filter(
        (F.col("pattern") != "") & F.col("action").isin(ALLOW, BLOCK)
    )
    rule_cols = ["pattern", "action", "priority"]
    rule_tokens = valid_rules.select(
        *rule_cols, _explode_tokens(F.col("pattern"), _WHOLE_TOKEN_PATTERN)
    ).fillna({"priority": 0})
    distinct_tokens = broadcast_if_small(
        store(rule_tokens.select("token").distinct(), "rule-tokens")
    )
    token_counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(
        F.col("token") == CATCH_ALL_TOKEN,
        F.zeroifnull("count"),
        -F.length("token"),
        "token",
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rule_cols)
        .agg(F.min_by("token", sort_key).alias("token"))
        .withColumn("regex", _wildcard_to_regex(F.col("pattern")))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add the winning rule's ``pattern`` (or null) and a ``verdict`` (its action or ``default``).

    ``rules`` has ``pattern``, ``action`` and ``priority``. Among matching rules the highest
    priority wins, then the longest pattern, then ``block``, then the lexicographically last
    pattern. Rules are deduplicated, a null priority is treated as 0, and rules without a pattern
    or a known action are ignored.

    URLs are never truncated. A URL that is null or lacks ``://`` is matched as an empty string.
    There is one output row per input row, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, nulls included, but existing ``pattern`` and ``verdict``
    columns are overwritten.
    """
    url = F.col(url_col)
    address = F.concat(url_host(url), url_path(url), url_query(url))
    addresses = pages.select(address.alias("address"))
    url_tokens = addresses.select(
        "address", _explode_tokens(F.col("address"), _TOKEN_PATTERN)
    )
    rule_index = store(index_rules(rules, url_tokens), "rule-index")

    precedence = F.struct(
        "priority", F.length("pattern").alias("length"), "action", "pattern"
    )
    best_matches = (
        join_lookup(url_tokens, rule_index, ["token"])
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence))
    )
    join_key = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "winner")
    best_matches = broadcast_if_small(
        store(best_matches.toDF(join_key, match_col), "url-verdicts")
    )
    joined = pages.withColumn(join_key, address).join(best_matches, join_key, "left")
    verdict = F.coalesce(F.col(match_col).action, F.lit(default))
    output_cols = {"pattern": F.col(match_col).pattern, "verdict": verdict}
    return joined.withColumns(output_cols).drop(join_key, match_col)
