"""URL filtering with large rule lists, using an inverted index on each rule's rarest literal token.

A *token* is a lowercased run of ASCII letters and digits. A rule can only match URLs that contain all of its whole
tokens, so it is indexed by the token that appears in the fewest URLs. Joining a URL's tokens to the index yields its
candidate rules, and only their regexes are evaluated. A rule without a whole token is indexed by the empty token,
which is added to every URL. There are two kinds of rules:

* A *site* rule, ``host/path``, matches that host and its subdomains if the rule's path is a prefix of the URL's path.
* A *pattern* matches case-insensitively anywhere in the host, path and query. ``*`` is a wildcard. A leading or
  trailing letter or digit must be at a token boundary, so ``bet`` does not match ``alphabet``.

Site rules take precedence over patterns, then longer rules over shorter ones, then ``block`` over ``allow``.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.skew import SkewConfig
from ordermill.session import create_local_df
from ordermill.sources.scratch import materialize, workspace

_TOKEN_CHARACTER = "[A-Za-z0-9]"


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Build ``kind``, ``rule``, ``verdict`` rows from rule-to-verdict mappings. Read large lists as tables instead."""
    rules = [
        (kind, *rule)
        for kind, verdicts in (("site", sites), ("pattern", patterns))
        for rule in verdicts.items()
    ]
    return create_local_df(spark, rules, "kind STRING, rule STRING, verdict STRING")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query (including ``?``). All are empty if ``://`` is missing."""
    text = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(text, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _extract_whole_tokens(text: Column, wildcard: str = "") -> Column:
    non_delimiter = f"[A-Za-z0-9{wildcard}]"
    tokens = F.regexp_extract_all(
        text, F.lit(f"(?<!{non_delimiter}){_TOKEN_CHARACTER}++(?!{non_delimiter})"), 0
    )
    return F.array_distinct(F.transform(tokens, lambda token: _ascii_lower(token)))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_regex(rule: Column) -> Column:
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    return F.concat(
        F.lit(r"^(?:[^/?]*\.)?"),
        _escape_regex(_ascii_lower(host)),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )


def _pattern_regex(rule: Column) -> Column:
    """Convert a wildcard pattern to a regex. Atomic groups prevent catastrophic backtracking with many wildcards."""
    literals = F.transform(F.split(rule, r"\*"), lambda literal: _escape_regex(literal))
    boundary = f"(?!(?<={_TOKEN_CHARACTER}){_TOKEN_CHARACTER})"
    return F.concat(
        F.lit(f"(?is)^(?>.*?{boundary}"),
        F.array_join(literals, ")(?>.*?"),
        F.lit(f"{boundary})"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and index ``token``. ``url_tokens`` has one row per URL and token.

    Rules that are empty, have an unknown kind, or have a verdict other than allow or block are dropped.
    """
    columns = ["kind", "rule", "verdict"]
    is_valid = (
        "kind IN ('site', 'pattern') AND rule <> '' AND verdict IN ('allow', 'block')"
    )
    valid_rules = rules.select(*columns).filter(is_valid)
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    rule_pattern = F.when(
        is_site & rule.contains("/"), F.concat(rule, F.lit("*"))
    ).otherwise(rule)
    tokens = _extract_whole_tokens(rule_pattern, wildcard="*")
    token_counts = lookup(
        valid_rules.withColumn("token", F.explode_outer(tokens)),
        url_tokens.groupBy("token").count(),
        "token",
    )
    rarest_token = F.expr(
        "coalesce(min_by(token, (coalesce(count, 0), token)), '') AS token"
    )
    regex = F.when(is_site, _site_regex(rule)).otherwise(_pattern_regex(rule))
    return token_counts.groupBy(*columns).agg(rarest_token).withColumn("regex", regex)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path`` and its best match's ``kind``, ``rule`` and ``verdict``.

    If no rule matches, kind and rule are null and the verdict is ``default``. A null or schemeless URL has an empty
    host and path. Duplicate rows and null ids are preserved, other columns are ignored, and each distinct URL is
    evaluated once. Long URLs are not truncated, and empty input produces empty output.
    """
    host, path, query = split_url(F.col("url"))
    target = F.concat(host, path, query)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), target.alias("target")
    )
    with workspace(pages.sparkSession) as store:
        targets = store(
            parsed.select("target")
            .distinct()
            .withColumn("tokens", _extract_whole_tokens(F.col("target")))
        )
        url_tokens = targets.select(
            "target", F.explode(F.array_append("tokens", "")).alias("token")
        )
        index = store(index_rules(rules, url_tokens))
        candidates = lookup(
            url_tokens,
            index,
            "token",
            how="inner",
            skew=SkewConfig(url_tokens, "target"),
        )
        matches = candidates.filter(F.regexp_like("target", "regex")).groupBy("target")
        best_matches = matches.agg(
            F.expr("max((kind = 'site', length(rule), verdict, rule, kind)) AS best")
        )
        verdicts = materialize(
            best_matches.select("target", "best.kind", "best.rule", "best.verdict")
        )
    classified = lookup(parsed, verdicts, "target", skew=SkewConfig(parsed, "page_id"))
    return classified.drop("target").fillna({"verdict": default})
