"""Tests for URL parsing and for rule matching, precedence and indexing."""

from ordermill.llm import queries, recipe
from ordermill.llm.urls import index_rules, apply_url_rules, build_rule_table
from ordermill.session import create_local_df
from tests.compare import assert_matches_reference, assert_rows
from tests.llm.corpora import with_conflicting_columns

# The URLs in these tests are made up.


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def test_site_rules_match_hosts_and_subdomains_and_prefer_longest_match(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "HTTP://WWW.Example.NET/en/x#y?z": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
        "http://Ä.example.com/de/\n": (
            "Ä.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://a.com/b.net/?to=http://c.net/": ("a.com", "/b.net/", None, "allow"),
        "://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "://casino.org/de/": ("casino.org", "/de/", "casino", "block"),
        "://a.net/"
        + "long/" * 20_000: ("a.net", "/" + "long/" * 20_000, "net/", "block"),
    }
    rows = [*enumerate(cases), (2, "http://net/"), (None, "http://net/")]
    verdicts = apply_url_rules(
        pages(spark, rows),
        build_rule_table(spark, recipe.SITE_RULES, recipe.URL_PATTERNS),
    )
    assert_rows(
        verdicts.drop("kind"), [(page_id, *cases[url]) for page_id, url in rows]
    )


def test_patterns_match_at_token_boundaries_unless_wildcarded(spark, like_a_cluster):
    patterns = {
        "bet": "block",
        "bet-on-science": "allow",
        "*slot*": "block",
        "/get/*.exe": "block",
        "vet": "allow",
    }
    patterns |= {
        "a+(b": "block",
        "": "block",
        "odd": "maybe",
        "*x*x*x*x*x*x*x*x*y": "block",
    }
    cases = {
        "h://alphabet.example/bets": None,
        "h://x.example/?q=BET": "bet",
        "h://bet-on-science.example/": "bet-on-science",
        "h://bet.vet.example/": "bet",
        "h://freeslots.example/": "*slot*",
        "h://x.example/get/a.exec/b.exe": "/get/*.exe",
        "h://x.example/get/a.exec": None,
        "h://x.example/a+(b": "a+(b",
        "h://odd.example/" + "x" * 500: None,
    }
    verdicts = apply_url_rules(
        pages(spark, enumerate(cases)),
        build_rule_table(spark, {}, patterns),
        default="block",
    )
    expected = [
        (page_id, rule, patterns.get(rule, "block"))
        for page_id, rule in enumerate(cases.values())
    ]
    assert_rows(verdicts.select("page_id", "rule", "verdict"), expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens = create_local_df(
        spark, zip(["net"] * 3 + ["example"] * 2 + ["en"]), "token string"
    )
    rules = build_rule_table(
        spark,
        {"example.net/en/": "allow", "net/": "block"},
        {"net/en*": "block", "*en": "block"},
    )
    expected = [
        ("example.net/en/", "en"),
        ("net/", "net"),
        ("net/en*", "net"),
        ("*en", ""),
    ]
    assert_rows(index_rules(rules, tokens).select("rule", "token"), expected)


def test_site_rule_matches_prefix_ending_mid_token(spark):
    verdicts = apply_url_rules(
        pages(spark, [(1, "h://a.net/english")]),
        build_rule_table(spark, {"net/en": "block"}, {}),
    )
    assert_rows(verdicts.select("rule"), [("net/en",)])


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), build_rule_table(spark, recipe.SITE_RULES, {})
    ).isEmpty()
    verdicts = apply_url_rules(
        pages(spark, [(1, "h://a/b")]), build_rule_table(spark, {}, {})
    )
    assert_rows(verdicts, [(1, "a", "/b", None, None, "allow")])


def test_url_verdicts_query_matches_reference(spark, larger_shop):
    matches = queries.url_verdicts(spark, larger_shop).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_reference(matches, "site_rule_matches", larger_shop)
