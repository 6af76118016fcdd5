"""Tests for URL rules and host reputation. All URLs and labels are synthetic."""

from collections import Counter

import numpy as np
import pytest

from colophon.llm import queries, urls
from tests.helpers import to_multiset, make_df, read_stored_rows

OUTCOMES_SCHEMA = "url string, bad boolean"

VERDICTS = {
    "https://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://net/fr/1": ("net", "/fr/1", "net/fr/", "block"),
    "http://É.planet/es/": ("É.planet", "/es/", None, "allow"),
    "x://a.net/es/to/http://b.com/": (
        "a.net",
        "/es/to/http://b.com/",
        "net/es/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(n, url, "clash") for n, url in enumerate(VERDICTS)]
    rows += [rows[0], (None, rows[1][1], None)]
    pages_df = make_df(spark, rows, "page_id long, url string, host string")

    classified_df = urls.classify_urls(
        pages_df, make_df(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
    )

    assert to_multiset(classified_df.select(classified_df.columns[:5])) == Counter(
        (n, *VERDICTS[u]) for n, u, _ in rows
    )


def test_host_reputation_uses_domain_and_suffix_priors(spark):
    outcomes = [("http://new.good0.org/", None), (None, True)]
    for n in range(12):
        outcomes += make_labelled_urls(f"h{n}.spam.co.uk", 19, 1) + make_labelled_urls(
            f"www.junk{n}.zz", 20, 0
        )
        outcomes += make_labelled_urls(f"a.good{n}.org", 1, 19) + make_labelled_urls(
            f"b.good{n}.org", n % 4, 17
        )
        outcomes += make_labelled_urls(f"shop{n}.co.uk", 1, 19) + make_labelled_urls(
            f"u{n}.blogs.org", 1, 19
        )
    outcomes += make_labelled_urls("once.good1.org", 1, 0) + make_labelled_urls(
        "flood.blogs.org", 3000, 0
    )
    expected = {
        "unseen.spam.co.uk/": "block",
        "me@H1.spam.co.uk.:8080/": "block",
        "h1.spam.co.uk/pardoned": "allow",
        "unseen.co.uk/": "allow",
        "www.junk3.zz/": "block",
        "once.good1.org/": "allow",
        "flood.blogs.org/": "block",
        "unseen.blogs.org/": "allow",
        "10.0.0.1/": "allow",
    }
    addresses = [*expected, "unseen.zz/", "unseen.org/"]
    pages_df = make_df(
        spark, [(a, f"https://{a}") for a in addresses], "page_id string, url string"
    )
    rules = [urls.Rule("allow", "spam.co.uk", "/pardoned")]
    config = urls.ReputationConfig(strength_range=(8, 200))

    classified_df = urls.classify_urls(
        pages_df, make_df(spark, outcomes, OUTCOMES_SCHEMA), rules, config
    )

    rows = {row.page_id: row for row in classified_df.collect()}
    assert {address: rows[address].verdict for address in expected} == expected
    assert rows["unseen.zz/"].bad_share > 0.7 and rows["unseen.org/"].bad_share < 0.2


def test_fitted_prior_approximates_true_prior(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 600)
    sample_sizes = rng.integers(1, 40, 600)
    bad_counts = rng.binomial(sample_sizes, true_rates)
    rows = [
        row
        for n in range(600)
        for row in make_labelled_urls(
            f"{n:03}.a.org", bad_counts[n], sample_sizes[n] - bad_counts[n]
        )
    ]
    outcomes_df = make_df(spark, rows, OUTCOMES_SCHEMA)

    hosts_pdf = (
        urls.compute_host_reputation(outcomes_df, outcomes_df)
        .orderBy("site")
        .toPandas()
    )

    posterior = rng.beta(3 + bad_counts, 7 + sample_sizes - bad_counts, (4000, 600))
    assert hosts_pdf["bad_share"].to_numpy() == pytest.approx(
        posterior.mean(axis=0), abs=0.03
    )
    assert hosts_pdf["bad_share_low"].to_numpy() == pytest.approx(
        np.quantile(posterior, 0.05, 0), abs=0.04
    )


def test_classifies_every_sample_page_and_joins_labels_to_hosts(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()

    pages = read_stored_rows(sample_dir, "pages")
    assert sorted(row.page_id for row in verdicts) == sorted(
        row["page_id"] for row in pages
    )
    assert sum({row.host: row.n_labelled for row in verdicts}.values()) > len(pages) / 4
