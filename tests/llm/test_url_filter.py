"""Tests for URL parsing, filter rules and host reputation. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftgauge.llm import urls
from driftgauge.llm.host_reputation import (
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from driftgauge.llm.queries import URL_RULES
from tests.llm.corpus import has_python_operator, table, with_conflicting_columns

OUTCOMES = "url string, is_bad boolean"
PAGES = "page_id long, url string"


def make_url_rows(host, n_bad, n_good):
    return [
        (f"https://{host}/", is_bad) for is_bad in [True] * n_bad + [False] * n_good
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://Example.ORG/es/1?a=/b#c": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://m.example.org/en/12": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://m.example.org/en/21": ("m.example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://Ä.com/de/\nhttp://b.org/": (
            "Ä.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.com/DE/"
        + "x" * 100_000: ("a.com", "/DE/" + "x" * 100_000, None, "allow"),
    }
    rows = [*enumerate(expected), (0, None), (None, None)]
    pages_df = with_conflicting_columns(table(spark, PAGES, rows))
    result_df = classify_urls(pages_df, table(spark, OUTCOMES, []), URL_RULES)
    assert sorted((row[:5] for row in result_df.collect()), key=repr) == sorted(
        ((n, *expected[url]) for n, url in rows), key=repr
    )
    assert not has_python_operator(result_df)
    assert classify_urls(pages_df.limit(0), table(spark, OUTCOMES, [])).count() == 0


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@www.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "www.go.com": ("go.com", "com"),
        "192.0.2.7:80": ("192.0.2.7", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hostname = urls.normalise_hostname(F.col("host"))
    hosts_df = table(spark, "host string", [(host,) for host in expected])
    actual = hosts_df.select(
        "host", urls.registered_domain(hostname), urls.public_suffix(hostname)
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_verdicts_reflect_host_domain_and_suffix_reputation(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    outcomes = [
        *(
            row
            for n in range(30)
            for subdomain in "ab"
            for row in make_url_rows(f"{subdomain}.site{n}.test", n % 3, 20)
        ),
        *(row for n in range(8) for row in make_url_rows(f"h{n}.spam.test", 9, 1)),
        *(row for n in range(12) for row in make_url_rows(f"www.d{n}.invalid", 8, 1)),
        *(
            row
            for n in range(10)
            for row in make_url_rows(f"user{n}.blogs.test", 0, 20)
        ),
        *make_url_rows("flood.blogs.test", 3000, 30),
        *make_url_rows("unlucky.site0.test", 1, 0),
        *[("https://a.site0.test/", None)] * 50,
    ]
    expected = {
        "a.site0.test/": "allow",
        "unlucky.site0.test/": "allow",
        "H1.spam.test:443/": "block",
        "new.spam.test/": "block",
        "new.spam.test/ok/": "allow",
        "www.new.invalid/": "block",
        "www.new.test/": "allow",
        "flood.blogs.test/": "block",
        "new.blogs.test/": "allow",
    }
    pages_df = table(
        spark, PAGES, [(n, f"https://{address}") for n, address in enumerate(expected)]
    )
    result_df = classify_urls(
        pages_df,
        table(spark, OUTCOMES, outcomes),
        [urls.UrlRule("allow", "spam.test", "/ok/")],
    )
    assert (
        dict(zip(expected, (row.verdict for row in sorted(result_df.collect()))))
        == expected
    )


def test_shrinkage_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng, rates = np.random.default_rng(28), {}
    for domain, rate in enumerate(rng.beta(2, 4, 80)):
        rates |= {
            f"h{n}.d{domain}.test": rng.beta(30 * rate, 30 * (1 - rate))
            for n in range(10)
        }
    bad_counts = {host: int(rng.binomial(5, rate)) for host, rate in rates.items()}
    outcomes_df = table(
        spark,
        OUTCOMES,
        [
            row
            for host in rates
            for row in make_url_rows(host, bad_counts[host], 5 - bad_counts[host])
        ],
    )
    reputation_pdf = compute_host_reputation(outcomes_df).toArrow().to_pandas()
    true_rates = reputation_pdf["name"].map(rates)
    assert ((reputation_pdf["bad_rate"] - true_rates) ** 2).mean() < 0.3 * (
        (reputation_pdf["n_bad"] / reputation_pdf["n_labelled"] - true_rates) ** 2
    ).mean()
    assert 0.92 < (reputation_pdf["bad_rate_lower"] <= true_rates).mean() < 0.995


def test_detects_junk_pages(spark):
    prose = "plain words " * 40
    expected = {
        f"<p>{prose}</p>": False,
        f"<p>Hi<SCRIPT>{prose}</script>": True,
        prose.replace(" ", " | "): True,
        "": True,
        None: None,
    }
    pages_df = table(spark, "html string", [(html,) for html in expected])
    assert (
        dict(pages_df.select("html", is_junk_page(F.col("html"))).collect()) == expected
    )
