"""Allow or block URLs by pattern rules, without cross joining rules and URLs.

Each rule is indexed by its most selective literal token, the one that occurs in the fewest URLs. An equi-join on token
finds each URL's candidate rules, and only their regular expressions are evaluated. Uses only built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.documents import hint_sort_merge_join
from tickframe.llm.scratch import stored
from tickframe.llm.urls import ascii_lower, url_host, url_path

VERDICTS = ("allow", "block")
# Catch-all token added to every URL. It is the join key for rules that have no literal token.
_ANY_TOKEN = "*"


def create_rules_df(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Create the rules DataFrame for ``classify_urls`` from a short list of ``(verdict, rule)`` pairs."""
    rule_structs = F.array(
        *(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules)
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(rule_structs.cast("array<struct<verdict: string, rule: string>>"))
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    ``rules_df`` has any number of ``verdict`` and ``rule`` rows, such as ``block`` and ``example.org/ads/``. A rule
    matches its host and all subdomains (any host if it specifies none), and its path is matched as a prefix. ``*``
    matches any text within the host or the path, and a trailing ``$`` anchors the end of the path. Only hosts are
    case-insensitive. The longest matching rule takes precedence; ties go to ``block``, then to the last in byte order.

    A null URL or one without ``://`` has an empty host and path, and long URLs are not truncated. Duplicate rows get
    identical results, and empty input returns no rows. Null rules are ignored, and a verdict that is not in
    ``VERDICTS`` fails the job.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = F.col("url").cast("string")
    urls_df = pages_df.select(
        "page_id",
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    tokens_df = urls_df.withColumn(
        "token", F.explode(_tokenize_url(F.col("host"), F.col("path")))
    )

    # Materialize the index so Spark knows its actual size, and either broadcasts it or shuffles with skew handling.
    index_df = stored(
        build_rule_index(rules_df, tokens_df.select("token")), "url-rules"
    )
    priority = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    target = F.concat_ws("?", "host", "path").alias("target")
    matches_df = tokens_df.join(index_df, "token").where(F.regexp_like(target, "regex"))
    # The join key differs from the grouping key, so both sides are freshly shuffled and Spark can split a skewed URL.
    best_matches_df = (
        matches_df.groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select(target, "best")
    )
    joined_df = urls_df.select("*", target).join(
        hint_sort_merge_join(best_matches_df), "target", "left"
    )
    return joined_df.select(
        *urls_df.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def build_rule_index(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and index ``token``, its least frequent token in ``url_tokens_df``."""
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit("Neither allow nor block: the verdict of "), "rule")
    )
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        invalid_verdict_error
    )
    pattern = F.regexp_replace("rule", r"\$\z", "")
    is_anchored = F.col("rule").endswith("$")
    host = ascii_lower(F.substring_index(pattern, "/", 1))
    path = F.regexp_extract(pattern, "(?s)/.*", 0)
    path = F.when(is_anchored, path).otherwise(F.concat(path, F.lit("*")))
    host = F.when(host == "", "*").otherwise(host)

    # Neither a host nor a path can contain "?", so this delimiter stops a wildcard from matching across the two.
    regex = F.concat(
        F.lit(r"\A(?:[^?]*\.)?"),
        _wildcard_to_regex(host),
        F.lit(r"\?"),
        _wildcard_to_regex(path),
        F.lit(r"\z"),
    )
    rule_tokens_df = rules_df.where(F.col("rule").isNotNull()).select(
        verdict.alias("verdict"),
        "rule",
        regex.alias("regex"),
        F.explode(_tokenize_url(_literal_part(host), _literal_part(path))).alias(
            "token"
        ),
    )
    token_rank = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens_df.join(url_tokens_df.groupBy("token").count(), "token", "left")
        .groupBy("verdict", "rule", "regex")
        .agg(F.min_by("token", token_rank).alias("token"))
    )


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct alphanumeric tokens, prefixed to tell host from path, plus the catch-all token."""

    def extract_tokens(part: Column, prefix: str) -> Column:
        return F.transform(
            F.regexp_extract_all(part, F.lit("[A-Za-z0-9]+"), 0),
            lambda x: F.concat(F.lit(prefix), x),
        )

    return F.array_distinct(
        F.concat(
            extract_tokens(host, "."),
            extract_tokens(path, "/"),
            F.array(F.lit(_ANY_TOKEN)),
        )
    )


def _literal_part(pattern: Column) -> Column:
    """Remove tokens adjacent to a wildcard, since they may match only part of a longer URL token."""
    return F.regexp_replace(pattern, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "*")


def _wildcard_to_regex(pattern: Column) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", "[^?]*")
