"""Tests for URL rules and host reputation. All hosts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import (
    beta_lower_bound,
    compute_host_reputation,
    score_urls,
)
from tests.support import collect_rows, values

# Labelled page counts per host, as (bad, good).
HISTORY = {
    **{f"{name}.fine{i}.test": (1, 29) for name in ("www", "blog") for i in range(12)},
    **{f"{name}.spam.co.uk": (38, 2) for name in "abcd"},
    "new.spam.co.uk": (0, 0),
    "reformed.spam.co.uk": (10, 290),
    "neighbour.co.uk": (0, 0),
    "unlucky.fine0.test": (1, 0),
    "hacked.fine1.test": (90, 10),
}


def pages(spark, urls):
    rows = [(url, "clashing", None) for url in urls]
    return spark.createDataFrame(rows, "url string, host string, site string")


def make_outcomes_df(spark, rows):
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_hosts_inherit_domain_prior_until_own_labels_dominate(spark):
    labels = [(None, True), ("http://neighbour.co.uk/", None)]
    for host, (n_bad, n_good) in HISTORY.items():
        labels += [
            (f"https://user@{host}.:443/{i}", i < n_bad) for i in range(n_bad + n_good)
        ]
    pages_df = pages(spark, [f"http://{host}/" for host in HISTORY])
    reputation_df = compute_host_reputation(pages_df, make_outcomes_df(spark, labels))
    blocked_hosts = values(
        score_urls(pages_df, reputation_df).filter("verdict = 'block'"), "host"
    )
    assert blocked_hosts == [
        *(f"{name}.spam.co.uk" for name in "abcd"),
        "hacked.fine1.test",
    ]

    sites = {row["site"]: row for row in collect_rows(reputation_df)}
    unlabelled_site = sites["new.spam.co.uk"]
    assert (unlabelled_site["domain"], unlabelled_site["suffix"]) == (
        "spam.co.uk",
        "co.uk",
    )
    assert unlabelled_site["bad_share"] > 3 * sites["www.fine2.test"]["bad_share"]
    assert (
        sites["www.fine0.test"]["bad_share"]
        < sites["unlucky.fine0.test"]["bad_share"]
        < 0.6
    )
    assert sites["reformed.spam.co.uk"]["bad_share"] == pytest.approx(
        10 / 300, abs=0.02
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(a, b) for a in (0.05, 0.7, 3.0, 40.0, 5000.0) for b in (0.6, 4.0, 300.0)]
    bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    rng = np.random.default_rng(1)
    for a, b, actual in values(
        spark.createDataFrame(shapes, "a double, b double"), "a", "b", bound
    ):
        assert actual == pytest.approx(
            np.quantile(rng.beta(a, b, 100_000), 0.05), abs=0.015
        )


def test_longest_matching_rule_applies_and_malformed_urls_are_scored(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/?u=http://b.org/", "com", "/de/", "com/de/", "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        (f"http://a.com{long_path}", "a.com", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = pages(spark, [url for url, *_ in expected])
    scored_df = score_urls(
        pages_df,
        compute_host_reputation(pages_df, make_outcomes_df(spark, [])),
        URL_RULES,
    )
    actual = values(scored_df, "page.url", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(expected)


def test_empty_tables(spark):
    reputation_df = compute_host_reputation(
        pages(spark, []), make_outcomes_df(spark, [])
    )
    assert collect_rows(score_urls(pages(spark, []), reputation_df)) == []
