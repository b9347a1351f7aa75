"""All hosts and outcome records in this file are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import UrlRule, host_reputation, judge_urls
from firmfold.llm.pages.reputation import beta_quantile
from firmfold.llm.pages.urls import (
    PUBLIC_SUFFIXES,
    bare_host,
    host_of,
    suffix_and_domain,
)
from firmfold.llm.queries import URL_RULES
from tests.llm.support import with_extra_columns
from tests.support.results import assert_rows, collect_tuples


def make_pages_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build an outcomes DataFrame from each host's (bad, good) page counts."""
    rows = [
        (f"https://{host}/", is_bad)
        for host, (num_bad, num_good) in host_counts.items()
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]
    return create_local_dataframe(spark, rows, "url string, is_bad boolean")


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://net/es/", "example.com", "", None, "allow"),
        *[("ftp://net/fr/a\nb#/es/", "net", "/fr/a\nb", "net/fr/", "block")] * 2,
        ("http://Éa.net:80/es/", "Éa.net:80", "/es/", None, "allow"),
        ("http://a.org/" + "x" * 500_000, "a.org", "/" + "x" * 500_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
    ]
    pages_df = with_extra_columns(
        make_pages_df(spark, (case[0] for case in cases)), "host", "site", "bad_share"
    )
    verdicts_df = judge_urls(pages_df, make_outcomes_df(spark, {}), URL_RULES).filter(
        "site = 'mine'"
    )
    assert len(set(verdicts_df.columns)) == len(verdicts_df.columns)
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_hosts_roll_up_to_their_registered_domain_and_suffix(spark):
    cases = [
        ("http://me@www.shop.co.uk.:8080/", "co.uk", "shop.co.uk"),
        ("http://a.b.deco.uk/", "uk", "deco.uk"),
        ("http://localhost", "localhost", "localhost"),
        ("http://192.0.2.1:80/", "", "192.0.2.1"),
        ("http://[::1]:80/", "", "[::1]"),
    ]
    host_parts = suffix_and_domain(bare_host(host_of(F.col("url"))), PUBLIC_SUFFIXES)
    assert_rows(
        make_pages_df(spark, (case[0] for case in cases)).select("url", *host_parts),
        cases,
    )


@pytest.mark.usefixtures("small_pieces")
def test_domain_prior_dominates_until_host_has_enough_observations(spark):
    host_counts = {f"h{n}.spam.test": (19, 1) for n in range(100)}
    host_counts |= {f"h{n}.fine{n % 6}.test": (1, 19) for n in range(300)}
    host_counts |= {"unlucky.fine0.test": (3, 0), "hacked.fine1.test": (300, 5)}
    host_counts |= {"honest.spam.test": (5, 300)}
    expected = {
        "new.spam.test": "block",
        "NEW.spam.test:8080": "block",
        "vouched.spam.test": "allow",
        "honest.spam.test": "allow",
        "unlucky.fine0.test": "allow",
        "hacked.fine1.test": "block",
        "unheard.invalid": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected] * 20)
    verdicts_df = judge_urls(
        pages_df,
        make_outcomes_df(spark, host_counts),
        [UrlRule("allow", "vouched.spam.test")],
    )
    rows = [(f"http://{host}/", verdict) for host, verdict in expected.items()]
    assert_rows(verdicts_df.select("url", "verdict"), rows * 20)


@pytest.mark.parametrize("alpha", [0.05, 1, 7.5, 1e9])
@pytest.mark.parametrize("beta", [0.05, 2, 300, 3e9])
def test_beta_quantile_matches_empirical_quantile(alpha, beta):
    empirical_quantile = np.quantile(
        np.random.default_rng(1).beta(alpha, beta, 400_000), 0.05
    )
    lower_bound = beta_quantile(np.array([alpha]), np.array([beta]), 0.05)
    assert lower_bound == pytest.approx(empirical_quantile, abs=0.005)


def test_posteriors_have_lower_mse_than_raw_rates_and_calibrated_bounds(spark):
    rng = np.random.default_rng(1)
    host_rates = {}
    host_counts = {}
    for domain, domain_rate in enumerate(rng.beta(2, 3, 60)):
        for host, host_rate in enumerate(
            rng.beta(15 * domain_rate, 15 * (1 - domain_rate), 20)
        ):
            hostname = f"h{host}.d{domain}.test"
            num_pages = int(rng.integers(1, 12))
            num_bad = int(rng.binomial(num_pages, host_rate))
            host_rates[hostname], host_counts[hostname] = host_rate, (
                num_bad,
                num_pages - num_bad,
            )
    rows = collect_tuples(
        host_reputation(make_outcomes_df(spark, host_counts)).drop("domain", "suffix")
    )
    true_rates = np.array([host_rates[host] for host, *_ in rows])
    num_bad, num_good, mean, lower_bound = np.array([row[1:] for row in rows]).T
    assert np.mean((mean - true_rates) ** 2) < 0.3 * np.mean(
        (num_bad / (num_bad + num_good) - true_rates) ** 2
    )
    assert np.mean(true_rates > lower_bound) == pytest.approx(0.95, abs=0.05)


def test_empty_input_returns_empty_result(spark):
    assert judge_urls(make_pages_df(spark, []), make_outcomes_df(spark, {})).isEmpty()


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "com")
