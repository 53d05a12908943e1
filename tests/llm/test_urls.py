"""Tests for URL rules on hand-written cases, and for URL language models against a reference and held-out URLs."""

import math
from collections import Counter

import pytest

from motefield.llm.queries import URL_RULES
from motefield.llm.saved import load_model, save_model
from motefield.llm.url_rules import Rule
from motefield.llm.urls import UrlModel, filter_urls, fit_url_model
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def witten_bell(training_urls, url, order):
    def extract_ngrams(text):
        padded = "^" * order + text + "$"
        return [
            [padded[i - context_len : i + 1] for context_len in range(order + 1)]
            for i in range(order, len(padded))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    log_likelihood = 0
    for ngrams in extract_ngrams(url):
        probability = 1 / 257
        for ngram in ngrams:
            if successor_counts := [
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            ]:
                probability = (counts[ngram] + len(successor_counts) * probability) / (
                    sum(successor_counts) + len(successor_counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/7?x=/en/1#y": (
            "www.example.org",
            "/es/7",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/15": ("example.org", "/EN/15", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://É.com/de/a\nb://c": ("É.com", "/de/a\nb://c", "com/de/", "block"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.org?/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://borg/" + "x" * 50_000: ("borg", "/" + "x" * 50_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result_df = filter_urls(
        with_conflicting_columns(pages(spark, expected), "verdict"), URL_RULES
    )
    actual = collect_rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [
        row[1 : len(expected_row) + 1]
        for row, expected_row in zip(actual, expected.values())
    ] == list(expected.values())
    assert {row[-1] for row in actual} == {"allow", "block"}
    assert_conflicting_columns_preserved(result_df)


def test_models_match_witten_bell_estimates_over_all_examples(spark):
    accepted = ["a.org/ab", "b.org/abab", "a.org/ab", ""]
    rejected = ["b.com/ba", "bb.com/"]
    rows = [(f"HTTP://{url}", url in rejected) for url in accepted + rejected] + [
        ("http://unknown", None)
    ]
    model = fit_url_model(table(spark, rows, "url string, rejected boolean"), order=3)
    eval_urls = ["a.org/ab", "b.com/abz", ""]
    for language_model, training_urls in (
        (model.accepted, accepted),
        (model.rejected, rejected),
    ):
        actual = language_model.mean_log_likelihood([url.encode() for url in eval_urls])
        assert actual == pytest.approx(
            [witten_bell(training_urls, url, 3) for url in eval_urls]
        )


@pytest.mark.parametrize("order, max_grams", [(4, 40), (6, 1)])
def test_scores_are_independent_of_in_memory_ngram_limit(
    spark, tmp_path, crowded, order, max_grams
):
    # Synthetic URLs in which most n-grams occur only once.
    accepted = [f"a.org/{generate_text(seed, 1)}" for seed in range(12)]
    rejected = [f"{generate_text(seed, 1)}.com/b" for seed in range(12, 24)]
    examples_df = table(
        spark,
        [(url, url in rejected) for url in accepted + rejected],
        "url string, rejected boolean",
    )
    eval_urls = [accepted[0], *[rejected[0]] * 50, "a.org/new", "z" * 60, "", None]
    in_memory_model, split_model = (
        fit_url_model(examples_df, order, limit) for limit in (1_000_000, max_grams)
    )
    assert (
        len(split_model.accepted.grams)
        <= max_grams
        < len(in_memory_model.accepted.grams)
    )
    assert (split_model.slope, split_model.intercept) == pytest.approx(
        (in_memory_model.slope, in_memory_model.intercept)
    )

    save_model(spark, split_model, f"{tmp_path}/model")
    expected_ratios = {
        url: witten_bell(rejected, url or "", order)
        - witten_bell(accepted, url or "", order)
        for url in eval_urls
    }
    for model in (in_memory_model, load_model(spark, UrlModel, f"{tmp_path}/model")):
        actual = collect_rows(
            filter_urls(pages(spark, eval_urls), [], model), "page_id", "log_ratio"
        )
        assert [ratio for _, ratio in actual] == pytest.approx(
            [expected_ratios[url] for url in eval_urls], abs=1e-12
        )


@pytest.mark.parametrize("max_grams", [1_000_000, 300])
def test_model_classifies_urls_without_matching_rule(spark, max_grams):
    def make_url(seed, domain):
        return f"http://{generate_text(seed, 1)}.{domain}/{('news/article', 'casino/bonus')[seed % 2]}/{seed}"

    examples = [(make_url(seed, "example"), seed % 2 == 1) for seed in range(400)]
    model = fit_url_model(
        table(spark, examples, "url string, rejected boolean"), max_grams=max_grams
    )
    result_df = filter_urls(
        pages(spark, [make_url(seed, "test") for seed in range(1000, 1100)]), [], model
    )
    for page_id, verdict, block_probability in collect_rows(
        result_df, "page_id", "verdict", "block_chance"
    ):
        assert (
            verdict == ("allow", "block")[page_id % 2]
            and abs(block_probability - page_id % 2) < 0.2
        )


def test_allows_all_urls_without_blocked_examples(spark):
    urls = [
        f"http://{generate_text(seed, 1)}.{domain}/"
        for seed in range(30)
        for domain in ("org", "net")
    ]
    assert set(
        collect_values(
            filter_urls(pages(spark, urls), [Rule("allow", "org")]), "verdict"
        )
    ) == {"allow"}
    assert set(collect_values(filter_urls(pages(spark, urls), []), "verdict")) == {
        "allow"
    }
    assert filter_urls(pages(spark, []), URL_RULES).count() == 0
