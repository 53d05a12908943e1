"""Tests for URL rule table matching against a brute-force reference implementation."""

import random

import pytest

from motefield.llm.url_rules import with_longest_match
from tests.comparison import collect_rows
from tests.llm.corpora import table, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"


def collect_rule_matches(spark, urls, rules):
    urls_df = table(
        spark,
        [(i, *url) for i, url in enumerate(urls)],
        "at int, host string, path string",
    )
    matched_df = with_longest_match(
        urls_df,
        with_conflicting_columns(table(spark, rules, RULES_SCHEMA), "suffix", "prefix"),
    )
    return [row[1:] for row in collect_rows(matched_df.select("at", "fit.*"))]


def reference_rule_match(host, path, rules):
    matches = [
        (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    _, verdict, _, rule_name = max(matches, default=[None] * 4)
    return rule_name, verdict


def test_applies_longest_matching_rule(spark, either_plan):
    rng = random.Random(0)

    def generate_host_and_path(min_length, max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_length, max_length))
        )
        return host, "/" + "".join(rng.choices("x/😀", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2, 3))
        for _ in range(80)
    ]
    urls = [generate_host_and_path(1, 5) for _ in range(400)] + [rules[0][1:]] * 200
    expected = [reference_rule_match(*url, rules) for url in urls]
    assert {verdict for _, verdict in expected} == {"allow", "block", None}
    assert collect_rule_matches(spark, urls, rules) == expected


def test_handles_edge_case_rules_and_urls(spark):
    rules = [("allow", "ORG", None)] * 2 + [
        ("allow", "a.org", "/x"),
        ("block", "a.org", "/x"),
        ("block", "net", ""),
    ]
    expected = {
        ("", ""): (None, None),
        ("org", ""): (None, None),
        ("net", ""): ("net", "block"),
        ("ba.org", "/x"): ("org/", "allow"),
        ("a." * 50_000 + "org", "/x" * 50_000): ("a.org/x", "block"),
    }
    assert collect_rule_matches(spark, expected, rules) == list(expected.values())
    assert collect_rule_matches(spark, [("org", "/")], []) == [(None, None)]
    assert collect_rule_matches(spark, [], rules) == []


def test_rejects_rules_without_host_or_valid_verdict(spark):
    with pytest.raises(ValueError, match="3 rules"):
        collect_rule_matches(
            spark,
            [],
            [
                ("block", None, "/"),
                (None, "org", "/"),
                ("deny", "org", "/"),
                ("block", "org", "/"),
            ],
        )
