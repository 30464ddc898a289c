"""Test URL rules and character n-gram models. All URLs here are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from matchlytics.llm.definitions import URL_VERDICTS_SQL
from matchlytics.llm.queries import URL_RULES, url_verdicts
from matchlytics.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    query_duckdb,
    table,
    with_clashing_columns,
)


def pages(spark, urls):
    return with_clashing_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )


def extract_ngrams(url):
    padded = "\x02" * 4 + url.lower() + "\x03"
    return [padded[start : start + 5] for start in range(len(padded) - 4)]


def fit_witten_bell(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_ngrams(url)):
        for start in range(5):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def log_probability(ngram):
        probability = 1 / 256
        for start in range(4, -1, -1):
            counts = counts_by_context[ngram[start:-1]]
            if counts.total() >= 2:
                num_distinct = len(counts)
                probability = (counts[ngram[-1]] + num_distinct * probability) / (
                    counts.total() + num_distinct
                )
        return math.log(probability)

    return lambda url: sum(map(log_probability, extract_ngrams(url))) / len(
        extract_ngrams(url)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.com/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.example.com/en/#x": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, None),
        "x://net/fr/\n?u=http://com/": ("net", "/fr/\n", "net/fr/", BLOCK),
        "http://É.planet/es/": ("É.planet", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(pages(spark, cases), URL_RULES).orderBy("page_id")
    assert result_df.select("host", "path", "rule", "verdict").collect() == list(
        cases.values()
    )


def test_rule_verdicts_match_sql_on_sample(spark, data_root):
    classified_df = url_verdicts(spark, str(data_root / "sf0.01"))
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_verdicts_df, query_duckdb(URL_VERDICTS_SQL, data_root / "sf0.01")
    )


def test_log_ratios_match_reference_model(spark, data_root):
    urls = [url for (url,) in sample_rows(data_root, "pages", "url")]
    urls += [urls[0]] * 50 + [
        None,
        "",
        "http://😀.org/é",
        "http://long.org/" + "ab" * 100_000,
    ]
    classified_df = classify_urls(pages(spark, urls), URL_RULES)
    rows = classified_df.selectExpr(
        "*", "pmod(xxhash64(url), 5) = 0 AS held_out"
    ).collect()
    allow_model, block_model = (
        fit_witten_bell(
            {r.url for r in rows if r.rule and r.verdict == verdict and not r.held_out}
        )
        for verdict in (ALLOW, BLOCK)
    )
    assert sorted(row.page_id for row in rows) == list(range(len(urls)))
    for row in rows:
        assert row.log_ratio == pytest.approx(
            block_model(row.url) - allow_model(row.url)
        )
        assert row.rule or row.verdict == (
            BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    names = iter(generate_text(0, 2000).split())

    def make_urls(domain, topic, count):
        return [
            f"http://{next(names)}.{domain}/{topic}-{next(names)}" for _ in range(count)
        ]

    matched_urls = make_urls("edu", "course-notes", 400) + make_urls(
        "bet", "casino-bonus", 60
    )
    unmatched_urls = make_urls("org", "course-notes", 50) + make_urls(
        "org", "casino-bonus", 50
    )
    classified_df = classify_urls(
        pages(spark, matched_urls + unmatched_urls),
        [Rule(ALLOW, "edu"), Rule(BLOCK, "bet")],
    )
    rows = classified_df.filter("rule IS NULL").collect()
    assert len(rows) == 100 and all(
        ("casino" in r.url) == (r.verdict == BLOCK) for r in rows
    )


def test_models_block_nothing_without_examples_of_both_classes(spark):
    urls = [f"http://a.net/es/{n}" for n in range(30)] + ["http://a.org/es/1"]
    classified_df = classify_urls(pages(spark, urls), URL_RULES).filter("rule IS NULL")
    assert classified_df.select("verdict", "block_probability").collect() == [
        (ALLOW, 0.5)
    ]
    assert classify_urls(pages(spark, []), []).collect() == []
