"""Filter URLs by explicit rules, falling back to the host's learned reputation.

Each host's bad-page rate has a beta posterior. Its prior comes from the other hosts in its
registered domain, whose prior comes from the other domains under its suffix. A new host in a bad
domain therefore starts with a high estimated rate, while three bad pages do not block a host in a
good one. Prior strength is estimated at each level from the variance between siblings (empirical
Bayes). Pages from the same host are correlated, so a very large host contributes little more
evidence about its domain than a moderately sized one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.llm.corpus import unused_column_name
from firmfold.llm.pages.urls import (
    PUBLIC_SUFFIXES,
    bare_host,
    host_of,
    path_of,
    suffix_and_domain,
)
from firmfold.storage.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_LEVELS = ("web", "suffix", "domain", "host")

# Intraclass correlation of a group's pages: the default when it cannot be estimated, and its bounds.
# The lower bound keeps prior strength under 100 pages, so a host's own data can outweigh the prior.
_USUAL_CORRELATION = 0.1
_MIN_CORRELATION = 0.01
_MAX_CORRELATION = 0.5

# Cap each group's weight in the correlation estimate so that the largest host does not dominate it.
_MAX_EFFECTIVE_PAGES = 50

# Cell edges for integrating a posterior, in standard deviations; the grid is densest near the mode.
_GRID = np.sinh(np.linspace(-4.5, 4.5, 257)) / 3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    outcomes: labelled pages with ``url`` and boolean ``is_bad`` columns; null labels are ignored.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is
    null and the page is blocked if its host's bad-page rate exceeds ``max_bad_share`` at the given
    confidence, so with no outcomes it is allowed. URLs that are null or lack ``://`` are grouped
    under the empty host. Duplicate rows are preserved, empty input yields empty output, and
    existing columns with the added names are overwritten.
    """
    host = F.col("host")
    path = F.col("path")
    join_key = unused_column_name(pages, "site")
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputation = host_reputation(
        outcomes.select("url", "is_bad").unionByName(unlabelled), confidence, suffixes
    ).select(host.alias(join_key), "bad_share", "bad_share_bound")

    parsed = pages.drop("bad_share", "bad_share_bound").withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    )
    scored = join_lookup(
        parsed.withColumn(join_key, bare_host(host)), reputation, [join_key]
    ).drop(join_key)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    no_rule = F.lit(None).cast("string")
    return scored.withColumns(
        {
            "rule": F.coalesce(*rule_names, no_rule),
            "verdict": F.coalesce(*rule_verdicts, reputation_verdict),
        }
    )


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the ``bad`` and ``good`` page counts and posterior bad-page rate for each ``host``.

    ``bad_share`` is the posterior mean, and ``bad_share_bound`` is the lower credible bound at the
    given confidence. A host whose rows all have a null ``is_bad`` gets its prior.
    """
    suffix, domain = suffix_and_domain(F.col("host"), suffixes)
    with scratch_scope(outcomes.sparkSession) as keep:
        host_counts = materialize(
            outcomes.groupBy(bare_host(host_of(F.col("url"))).alias("host"))
            .agg(
                F.count_if("is_bad").alias("bad"),
                F.count_if(~F.col("is_bad")).alias("good"),
            )
            .withColumns({"web": F.lit(0), "suffix": suffix, "domain": domain})
        )
        levels = [host_counts]
        for depth in reversed(range(1, len(_LEVELS))):
            levels.insert(0, _pool_by_parent(levels[0], _LEVELS[:depth]))
        posterior = levels[0].selectExpr("web", "bad + 1 AS alpha", "good + 1 AS beta")
        for depth in range(1, len(_LEVELS)):
            parents = posterior.select(*_LEVELS[:depth], "alpha", "beta")
            posterior = _apply_shrinkage(
                materialize(join_lookup(levels[depth], parents, _LEVELS[:depth]))
            )
        mean = F.expr("alpha / (alpha + beta)").alias("bad_share")
        bound = _lower_bound(confidence).alias("bad_share_bound")
        return keep(
            posterior.select("host", "domain", "suffix", "bad", "good", mean, bound)
        )


def _effective_count(count_col: str) -> Column:
    """Convert a group's bad or good page count to an effective sample size."""
    additional_pages = F.greatest(F.col("bad") + F.col("good") - 1, F.lit(0))
    return F.col(count_col) / (1 + _USUAL_CORRELATION * additional_pages)


def _pool_by_parent(groups: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    return groups.groupBy(*parent_keys).agg(
        *(F.sum(_effective_count(c)).alias(c) for c in ("bad", "good"))
    )


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Replace the parent's posterior ``alpha`` and ``beta`` on each group with the group's own.

    Each group's contribution is first subtracted from the parent's posterior to avoid double counting.
    """
    num_pages = (F.col("bad") + F.col("good")).cast("double")
    alpha = F.col("alpha") - _effective_count("bad")
    beta = F.col("beta") - _effective_count("good")
    prior_mean = alpha / (alpha + beta)
    uncertainty = 1 / (alpha + beta + 1)
    correlation = _estimate_correlation(groups, num_pages, prior_mean, uncertainty)
    prior_strength = 1 / (correlation + (1 - correlation) * uncertainty) - 1
    return groups.withColumns(
        {
            "alpha": prior_strength * prior_mean + F.col("bad"),
            "beta": prior_strength * (1 - prior_mean) + F.col("good"),
        }
    )


def _estimate_correlation(
    groups: DataFrame, num_pages: Column, prior_mean: Column, uncertainty: Column
) -> float:
    """Estimate the intraclass correlation by the method of moments.

    Uses the variance not explained by sampling noise or by ``uncertainty`` in the prior mean.
    """
    variance = prior_mean * (1 - prior_mean)
    weight = F.least(num_pages - 1, F.lit(_MAX_EFFECTIVE_PAGES))
    excess_var = (
        (F.col("bad") - num_pages * prior_mean) ** 2 - num_pages * variance
    ) / (num_pages * (num_pages - 1))
    unexplained_var = F.sum(weight * (excess_var - variance * uncertainty))
    ratio = F.try_divide(unexplained_var, F.sum(weight * variance * (1 - uncertainty)))
    estimate = groups.filter(num_pages > 1).agg(ratio).first()[0]
    if estimate is None:
        return _USUAL_CORRELATION
    return min(max(estimate, _MIN_CORRELATION), _MAX_CORRELATION)


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by integrating over log-odds, where the density is smooth and unimodal."""
    a, b = alpha[:, None], beta[:, None]
    edges = np.log(a / b) + _GRID * np.sqrt(1 / a + 1 / a**2 + 1 / b + 1 / b**2)
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = -a * np.logaddexp(0, -midpoints) - b * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
        edges
    )
    remaining_mass = probability * masses.sum(axis=1, keepdims=True) - (
        masses.cumsum(axis=1) - masses
    )
    cell_fractions = np.clip(remaining_mass, 0, masses + 1e-300) / (masses + 1e-300)
    return np.exp(
        -np.logaddexp(0, -edges[:, 0] - (cell_fractions * np.diff(edges)).sum(axis=1))
    )


def _lower_bound(confidence: float) -> Column:
    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    return F.arrow_udf(compute_lower_bound, "double")("alpha", "beta")
