"""Allow or block URLs by pattern rules, using an inverted index to avoid a cross join.

Each rule is indexed by one literal token that any matching URL must contain, choosing the least
frequent in the input URLs. URLs are joined to rules on that token, and regular expressions are
evaluated only for the resulting candidate pairs.

A rules table can be of any size and has these columns:

    rule        rule name
    verdict     ``allow`` or ``block``
    priority    the highest-priority matching rule wins; ``block`` wins ties
    regex       a Java regular expression, searched for in the concatenated host and path
    tokens      lowercase ASCII alphanumeric tokens that every matching URL has as whole tokens
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.lookups import broadcast_if_small, join_lookup
from tallybook.sources.scratch import stage

# Words in host names that commonly mark adult, gambling, pharmacy, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Added to every URL so that rules with no literal token are evaluated against all URLs.
_WILDCARD_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``verdict``, ``host`` and ``path`` columns; longer patterns take priority.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A ``*``
    matches any characters within the host or within the path. A null path matches all paths, and
    rows with a null host or verdict are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    # Drop tokens next to a wildcard or at the end of the path; they may be part of a longer token.
    literal_text = F.regexp_replace(
        _ascii_lower(F.concat_ws("/", host, F.concat(path, F.lit("*")))),
        r"[a-z0-9]*\*[a-z0-9*]*",
        " ",
    )
    return _build_rules(
        sites.dropna(subset=["host", "verdict"]),
        name,
        F.length(name),
        regex,
        literal_text,
    )


def build_host_word_rules(words: DataFrame) -> DataFrame:
    """Build rules from ``verdict`` and ``word`` columns, with lower priority than any site rule.

    A rule matches hosts that contain its word with no letter or digit on either side.
    """
    word = _ascii_lower(F.col("word"))
    regex = F.concat(
        F.lit("^[^/]*(?<![a-z0-9])"), _escape_regex(word), F.lit("(?![a-z0-9])")
    )
    return _build_rules(
        words.dropna(subset=["word", "verdict"]), word, F.lit(-1), regex, word
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each row's ``url``, returning its ``page_id``, ``host``, ``path`` and ``verdict``.

    ``rule`` and ``priority`` come from the best matching rule. If no rule matches, they are null
    and the verdict is ``default``. The host follows the first ``://`` and is ASCII-lowercased, and
    the path ends at ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate
    rows get the same verdict, and other input columns are ignored.
    """
    url, url_pattern = (
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        "://([^/?#]*)([^?#]*)",
    )
    parsed = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    token_array = F.array_append(
        _extract_tokens(_ascii_lower(F.col("address"))), _WILDCARD_TOKEN
    )
    url_tokens = stage(parsed.select("address").distinct()).withColumn(
        "token", F.explode(token_array)
    )
    best_matches = stage(
        url_tokens.join(
            broadcast_if_small(stage(index_rules(rules, url_tokens))), "token"
        )
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(F.struct("priority", "verdict", "rule")).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = join_lookup(parsed, best_matches, "address", "left")
    return classified.select(
        "page_id", "host", "path", "winner.rule", "winner.priority", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Assign each rule a ``token`` join key: whichever of its tokens is rarest in ``url_tokens``.

    Ties go to the longest token.
    """
    frequencies = stage(url_tokens.groupBy("token").agg(F.count("*").alias("urls")))
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    return (
        join_lookup(rule_tokens, frequencies, "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_WILDCARD_TOKEN)).alias("token")
        )
    )


def _build_rules(
    df: DataFrame, name: Column, priority: Column, regex: Column, literal_text: Column
) -> DataFrame:
    return df.select(
        name.alias("rule"),
        "verdict",
        priority.alias("priority"),
        regex.alias("regex"),
        _extract_tokens(literal_text).alias("tokens"),
    )


def _extract_tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[a-z0-9]+"), 0))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _glob_to_regex(text: Column, wildcard_regex: str) -> Column:
    return F.replace(_escape_regex(text), F.lit(r"\*"), F.lit(wildcard_regex))
