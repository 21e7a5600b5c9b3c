"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_rows
from tillhouse.llm import urls
from tillhouse.llm.queries import URL_RULES


def run_url_filter(spark, rows, rules=()):
    pages_df = with_conflicting_columns(
        create_df(spark, "url string, bad boolean", rows)
    )
    return urls.classify_urls(pages_df, urls.compute_host_reputation(pages_df), rules)


def make_host_pages(host, n_bad, n_good):
    return [
        (f"https://{host}/page", is_bad) for is_bad in [True] * n_bad + [False] * n_good
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/a": ("", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/#": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://net/a://b\nc#d": ("net", "/a://b\nc", "net/", "block"),
        "http://É.example.com/de/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
    }
    rules = [*URL_RULES, urls.UrlRule("allow", "net")]
    result_df = run_url_filter(spark, [(url,) for url in expected] * 2, rules)
    rows = collect_rows(result_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_host_reputation_shrinks_towards_domain_prior(spark):
    rows = [
        page
        for n in range(30)
        for page in make_host_pages(f"w{n % 3}.good{n // 3}.co.uk", 1, 19)
    ]
    rows += [
        page for n in range(4) for page in make_host_pages(f"w{n}.rotten.co.uk", 19, 1)
    ]
    rows += make_host_pages("unlucky.good1.co.uk", 1, 0) + make_host_pages(
        "hijacked.good2.co.uk", 90, 10
    )
    rows += [("http://me@new.rotten.co.uk:81/", None), ("http://unknown.co.uk/", None)]

    verdicts = dict(collect_rows(run_url_filter(spark, rows), "host", "verdict"))

    blocked_hosts = {host for host, verdict in verdicts.items() if verdict == "block"}
    bad_domain_hosts = {f"w{n}.rotten.co.uk" for n in range(4)} | {
        "me@new.rotten.co.uk:81"
    }
    assert blocked_hosts == bad_domain_hosts | {"hijacked.good2.co.uk"}


def test_fitted_prior_matches_true_prior_and_outperforms_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {f"h{n}.example.org": rng.betavariate(4, 16) for n in range(1500)}
    rows = [
        (f"http://{h}/", rng.random() < rate)
        for h, rate in true_rates.items()
        for _ in range(40)
    ]
    hosts = urls.compute_host_reputation(
        create_df(spark, "url string, bad boolean", rows)
    ).collect()

    for host in hosts:
        assert host.bad_rate == pytest.approx((host.n_bad + 4) / (40 + 20), abs=0.03)
    shrinkage_squared_error = sum(
        (host.bad_rate - true_rates[host.host]) ** 2 for host in hosts
    )
    assert shrinkage_squared_error < 0.75 * sum(
        (host.n_bad / 40 - true_rates[host.host]) ** 2 for host in hosts
    )
    assert sum(
        true_rates[host.host] < host.bad_rate_low for host in hosts
    ) < 0.06 * len(hosts)


def test_pages_are_labelled_by_visible_text(spark):
    expected = {
        "<p>Online CASINO</p>": True,
        "<p>buy### now$$$</p>": True,
        "<script>casino()</script><a class='xxx'>alphabets &#38; caterpillars</a>": False,
        "<br>": None,
        None: None,
    }
    pages_df = create_df(spark, "html string", [(html,) for html in expected])
    assert (
        dict(collect_rows(pages_df, "html", urls.is_low_quality(col("html"))))
        == expected
    )
