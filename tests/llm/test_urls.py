"""Tests for URL rules and host reputation. All addresses are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from actiontally.llm.plans import RULED_URLS_SQL, URL_RULES, url_verdicts
from actiontally.llm.urls import Rule, UrlFilter, beta_lower_bound
from actiontally.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import table, count_rows_by, with_conflicting_columns

OUTCOMES_SCHEMA = "url STRING, bad BOOLEAN"
GOOD_HOSTS = {
    f"h{host}.good{n}.com": (n % 2, 20) for n in range(10) for host in range(3)
}


def make_pages_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url STRING")


def make_outcomes_df(spark, counts):
    """Build an outcomes DataFrame from a mapping of host to (bad, good) page counts."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (num_bad, num_good) in counts.items()
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]
    return table(spark, rows, OUTCOMES_SCHEMA)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        ("http://a.NET/x?y#z", "a.net", "/x", "net/", "block"),
        ("http://a.NET/x?y#z", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?/x", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "https://m.Example.net/en/1",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://noexample.com/de/", "noexample.com", "/de/", None, "allow"),
        ("x://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        ("http://u@a.net:80/#/", "u@a.net:80", "/", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://net/" + "y" * 10**6, "net", "/" + "y" * 10**6, "net/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in cases])
    )
    verdicts_df = UrlFilter(URL_RULES).judge(
        pages_df, table(spark, [], OUTCOMES_SCHEMA)
    )
    assert count_rows_by(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert count_rows_by(verdicts_df, "site") == {("mine",): len(cases)}


def collect_verdicts(spark, url_filter, urls, counts):
    verdicts_df = url_filter.judge(
        make_pages_df(spark, [f"x://{url}" for url in urls]),
        make_outcomes_df(spark, counts),
    )
    return {row.url.removeprefix("x://"): row.verdict for row in verdicts_df.collect()}


def test_blocks_host_on_strong_evidence_unless_a_rule_overrides(spark, never_broadcast):
    counts = {
        "unlucky.good0.com": (1, 0),
        "hacked.good1.com": (400, 0),
        "10.0.0.1": (300, 0),
    }
    expected = {
        "h0.good0.com/": "allow",
        "unlucky.good0.com/": "allow",
        "hacked.good1.com/": "block",
        "me@Hacked.good1.com.:8080/": "block",
        "hacked.good1.com/safe/": "allow",
        "h0.good1.com/both/": "block",
        "10.0.0.1/": "block",
        "11.0.0.1/": "allow",
    }
    path_rules = [("allow", "/safe/"), ("block", "/both/"), ("allow", "/both/")]
    url_filter = UrlFilter(
        [Rule(verdict, "good1.com", path) for verdict, path in path_rules]
    )
    assert (
        collect_verdicts(spark, url_filter, expected, GOOD_HOSTS | counts) == expected
    )


def test_unseen_host_inherits_registered_domain_reputation_when_subdomains_are_similar(
    spark,
):
    counts = {f"h{host}.spam.co.uk": (20, host % 2) for host in range(4)}
    counts |= {f"shop{n}.co.uk": (0, 20) for n in range(5)}
    expected = {
        "unseen.spam.co.uk": "block",
        "unseen.co.uk": "allow",
        "unseen.example": "allow",
    }
    assert (
        collect_verdicts(spark, UrlFilter(), expected, GOOD_HOSTS | counts) == expected
    )


def test_shrinkage_estimates_approximate_posterior_mean_under_true_prior(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(2, 6, 1500)
    page_counts = rng.integers(1, 15, 1500)
    bad_counts = rng.binomial(page_counts, true_rates)
    counts = {
        f"{n:04}.one.org": (bad_counts[n], page_counts[n] - bad_counts[n])
        for n in range(1500)
    }
    reputation_df = UrlFilter().reputation(
        make_pages_df(spark, []), make_outcomes_df(spark, counts)
    )
    estimates = np.array([row.bad_rate for row in sorted(reputation_df.collect())])
    assert np.abs(estimates - (bad_counts + 2) / (page_counts + 8)).mean() < 0.015
    assert np.mean((estimates - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )


def test_beta_lower_bound_matches_empirical_quantile(spark):
    shape_params = [
        (alpha, beta)
        for alpha in (0.01, 1.0, 3.5, 40.0, 1e7)
        for beta in (1.0, 7.0, 500.0)
    ]
    lower_bound = beta_lower_bound(col("bad"), col("good"), 0.95)
    bounds_df = table(spark, shape_params, "bad DOUBLE, good DOUBLE").select(
        "*", lower_bound
    )
    for alpha, beta, actual in bounds_df.collect():
        samples = np.random.default_rng(1).beta(alpha, beta, 100_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        UrlFilter()
        .judge(make_pages_df(spark, []), table(spark, [], OUTCOMES_SCHEMA))
        .collect()
        == []
    )


def test_rule_verdicts_match_sql_on_recorded_pages(spark, small_dir):
    verdicts_df = url_verdicts(spark, small_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert verdicts_df.count() == read_table(spark, small_dir, "pages").count()
    assert_matches_sql(
        verdicts_df.filter("rule IS NOT NULL"), RULED_URLS_SQL, small_dir
    )
