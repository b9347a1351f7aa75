import math
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmfold.columns import (
    COUNTRY,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    NAME,
    NAME_L,
    NAME_R,
    PAIR,
    PROBABILITY,
    RECORDS,
)
from firmfold.joins.tiles import SIDE, TILE
from firmfold.limits import TILE_ROWS
from firmfold.model import Model
from firmfold.operators import matching
from firmfold.operators.sampling import exact_sample
from firmfold.operators.supervised import fit_pair_matcher
from firmfold.operators.training import (
    blocked_pair_counts,
    expectation_maximisation,
    level_proportions,
    random_pair_layout,
    train,
)
from firmfold.queries import training
from firmfold.queries.inputs import cleaned_records, reviewed_pairs
from firmfold.settings import (
    COUNTRY_RULE,
    DEFAULT_COMPARISONS,
    DEFAULT_SETTINGS,
    EXACT,
    NAME_COMPARISON,
    BlockingRule,
    Comparison,
    Level,
    all_patterns,
    prefix_rule,
)
from firmfold.sources.documents import bundled_settings
from firmfold.storage.scratch import materialize
from tests.support.brute_force import as_records, name_level, same_country
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, make_records_df
from tests.test_packs import make_company_names


def test_exact_sample_is_independent_of_row_order_and_rough_count(spark):
    ids_df = spark.range(20_000).toDF(ID)
    sample = sorted(collect_tuples(exact_sample(ids_df, 5_000)))
    assert len(set(sample)) == len(sample) == 5_000
    assert np.mean([record_id < 4_000 for (record_id,) in sample]) == pytest.approx(
        0.2, abs=0.02
    )
    for rough_count in (10, 10**9):
        assert_rows(
            exact_sample(ids_df.repartition(7), 5_000, rough_count=rough_count), sample
        )
    assert sorted(collect_tuples(exact_sample(ids_df, 5_000, seed=1))) != sample


@pytest.mark.parametrize("size", [0, None, 50, 51])
def test_exact_sample_returns_all_rows_if_size_is_zero_none_or_at_least_row_count(
    spark, size
):
    assert exact_sample(spark.range(50).toDF(ID), size).count() == 50


def test_training_sample_deduplicates_redelivered_mentions(spark, odd_tables):
    ids = [
        row[0]
        for row in collect_tuples(training.training_sample(spark, odd_tables, size=300))
    ]
    assert len(set(ids)) == len(ids) == 300


@pytest.mark.parametrize(
    "population", [2, 1_414, 1_415, 1_416, 2_001, 2_450, 31_251, 10**12]
)
def test_random_pair_layout_uses_most_of_pair_budget(population):
    size, group_size = random_pair_layout(population, 1_000_000)
    pair_count = size // group_size * math.comb(group_size, 2) + math.comb(
        size % group_size, 2
    )
    assert pair_count == math.comb(population, 2) or 900_000 <= pair_count
    assert pair_count <= 1_000_000


def test_u_probabilities_are_exact_when_all_pairs_fit_budget(
    spark, odd_tables, odd_records
):
    pairs = list(combinations(as_records(odd_records), 2))
    name_counts = Counter(name_level(a.name, b.name) for a, b in pairs)
    country_counts = Counter(int(same_country(a, b)) for a, b in pairs)
    expected = [
        (
            comparison,
            gamma,
            counts[gamma],
            len(pairs),
            (counts[gamma] or 0.5) / len(pairs),
        )
        for comparison, counts, levels in (
            ("name", name_counts, 8),
            ("country", country_counts, 2),
        )
        for gamma in range(levels)
    ]
    assert_rows(training.estimate_u_random_pairs(spark, odd_tables), expected)


def test_sampled_u_probabilities_approximate_exact_proportions(spark, large_tables):
    records = cleaned_records(spark, large_tables)
    all_pairs_rule = BlockingRule(("0",))
    counts = blocked_pair_counts(records, all_pairs_rule, DEFAULT_COMPARISONS)
    proportions = level_proportions(counts, DEFAULT_COMPARISONS)
    for row in training.estimate_u_random_pairs(spark, large_tables).collect():
        exact_u = proportions[row.comparison][row.gamma]
        assert 900_000 <= row.pairs_used <= 1_000_000
        assert abs(row.u - exact_u) <= 0.0001 + 0.3 * min(exact_u, 1 - exact_u)


@pytest.mark.parametrize(
    ("in_settings", "by_caller", "used"),
    [(None, None, 120_000), (900, None, 900), (900, 0, 120_000)],
)
def test_train_counts_all_pairs_unless_sampling_is_requested(
    spark, monkeypatch, in_settings, by_caller, used
):
    pair_totals = []
    monkeypatch.setattr(
        "firmfold.operators.training.expectation_maximisation",
        lambda counts, *_: pair_totals.append(sum(counts.values())),
    )
    source_df = spark.range(120_000).selectExpr("id", "'firm ' || id % 40", "'US'")
    records = source_df.toDF(ID, NAME, COUNTRY)
    settings = replace(bundled_settings("free_conditions"), training_sample=in_settings)
    train(records, settings, by_caller, max_random_pairs=100)
    assert pair_totals == [math.comb(used, 2)]


def test_random_pair_layout_maximises_sampled_records():
    assert random_pair_layout(10**9, 1_000_000) == (2_000_000, 2)
    assert random_pair_layout(140_000, 1_000_000)[0] > 130_000


def test_expectation_maximisation_recovers_a_known_mixture():
    comparisons = [
        Comparison(name, name, (Level("same", EXACT), Level(""))) for name in "abc"
    ]
    m = {"a": (0.2, 0.8), "b": (0.3, 0.7), "c": (0.05, 0.95)}
    u = {"a": (0.99, 0.01), "b": (0.9, 0.1), "c": (0.8, 0.2)}

    def likelihood(level_probs: dict, pattern: tuple) -> float:
        return math.prod(
            level_probs[name][gamma] for name, gamma in zip("abc", pattern)
        )

    counts = {
        p: 5e6 * likelihood(m, p) + 95e6 * likelihood(u, p)
        for p in all_patterns(comparisons)
    }
    initial_model = Model(dict.fromkeys("abc", (0.1, 0.9)), u)
    settings = replace(DEFAULT_SETTINGS, em_convergence=1e-9, max_iterations=1_000)
    *earlier, last = expectation_maximisation(
        counts, comparisons, initial_model, settings
    )
    assert last.converged and not any(iteration.converged for iteration in earlier)
    assert last.match_share == pytest.approx(0.05)
    assert last.m == {
        name: pytest.approx(values, abs=1e-6) for name, values in m.items()
    }

    capped_settings = replace(settings, max_iterations=3)
    iterations = expectation_maximisation(
        counts, comparisons, initial_model, capped_settings
    )
    assert [iteration.converged for iteration in iterations] == [False] * 3


def test_trained_model_matches_brute_force_em(spark, odd_tables, odd_records):
    pairs = list(combinations(as_records(odd_records), 2))
    levels = np.array([name_level(a.name, b.name) for a, b in pairs])
    u = np.bincount(levels, minlength=8).clip(min=0.5) / len(pairs)
    levels = levels[[same_country(a, b) for a, b in pairs]]
    m = np.array(NAME_COMPARISON.starting_m)
    prior = 0.01
    for _ in range(50):
        p = prior * m[levels] / (prior * m[levels] + (1 - prior) * u[levels])
        previous_params = [*m, prior]
        m = np.bincount(levels, p, 8) / p.sum()
        prior = p.mean()
        if np.abs(np.subtract(previous_params, [*m, prior])).max() < 0.0001:
            break

    model_df = training.train_match_model(spark, odd_tables).orderBy("gamma")
    name_df = model_df.where("comparison = 'name'").select("m", "u", "weight")
    assert np.array(collect_tuples(name_df)) == pytest.approx(
        np.column_stack([m, u, np.log2(m / u)])
    )
    assert_rows(
        model_df.where("comparison = 'country'").select("gamma", "m"),
        [(0, 0.1), (1, 0.9)],
    )


def test_training_session_updates_only_comparisons_outside_its_blocking_rule(
    odd_records,
):
    initial_m = {
        comparison.name: comparison.starting_m for comparison in DEFAULT_COMPARISONS
    }
    assert train(odd_records, sessions=()).m == initial_m
    fitted_m = train(
        odd_records, sample_size=100, sessions=[prefix_rule(3, same_country=False)]
    ).m
    assert fitted_m["name"] == initial_m["name"]
    assert fitted_m["country"] != initial_m["country"]
    assert sum(fitted_m["country"]) == pytest.approx(1)


def test_stability_report_matches_model_trained_at_same_sample_size(
    spark, odd_tables, odd_records
):
    report = training.training_sample_stability(spark, odd_tables)
    row_count = odd_records.count()
    assert {row[0] for row in collect_tuples(report)} == {
        row_count,
        row_count // 2,
        row_count // 4,
    }
    expected = training.train_match_model(spark, odd_tables, sample_size=row_count // 4)
    assert_rows(
        report.where(f"sample_size = {row_count // 4}").drop("sample_size"),
        collect_tuples(expected),
    )


def test_review_trained_matcher_is_accurate_on_later_reviews(spark, large_tables):
    scored = training.review_trained_matcher(spark, large_tables).toPandas()
    positives, negatives = (
        scored[PROBABILITY][scored.verdict == v].to_numpy() for v in (True, False)
    )
    assert len(scored) >= 300
    assert (scored.predicted == scored.verdict).mean() >= 0.87
    assert np.greater.outer(positives, negatives).mean() >= 0.9


def test_matcher_is_deterministic_and_symmetric(spark, odd_tables):
    labelled = materialize(reviewed_pairs(spark, odd_tables))
    matcher = fit_pair_matcher(labelled)
    assert fit_pair_matcher(labelled.repartition(3)) == matcher
    column_swaps = {
        NAME_L: NAME_R,
        NAME_R: NAME_L,
        COUNTRY_L: COUNTRY_R,
        COUNTRY_R: COUNTRY_L,
    }
    swapped = labelled.toDF(
        *(column_swaps.get(name, name) for name in labelled.columns)
    )
    expected = collect_tuples(matcher.score(labelled).select(*PAIR, PROBABILITY))
    assert_rows(matcher.score(swapped).select(*PAIR, PROBABILITY), expected)


@pytest.mark.parametrize("known", ["verdict", "NOT verdict", "false"])
def test_matcher_handles_single_class_or_empty_training_data(spark, odd_tables, known):
    labelled = reviewed_pairs(spark, odd_tables)
    scored = fit_pair_matcher(labelled.where(known)).score(labelled)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(scored.select(PROBABILITY))
    )


def test_large_country_block_has_exact_pair_counts_with_low_replication(
    spark, monkeypatch
):
    # The company names are synthetic.
    names = [
        *make_company_names(2_600),
        *make_company_names(50),
        *(f"{name} x" for name in make_company_names(30)),
    ]
    records = make_records_df(spark, [(i, name, "US") for i, name in enumerate(names)])
    tiled_row_counts = []
    original_tile_counts = matching.tile_counts

    def tile_counts_spy(tiling, comparisons):
        tiled_row_counts.append(tiling.placed()[0].count())
        return original_tile_counts(tiling, comparisons)

    def count_pairs(tile_rows: int) -> dict:
        with configured(spark, {TILE_ROWS.setting: tile_rows}):
            return blocked_pair_counts(records, COUNTRY_RULE, [NAME_COMPARISON])

    small_tile_counts = count_pairs(100)
    monkeypatch.setattr(matching, "tile_counts", tile_counts_spy)
    assert count_pairs(450) == small_tile_counts
    assert sum(small_tile_counts.values()) == math.comb(len(names), 2)
    assert tiled_row_counts == [2 * len(set(names))]


@pytest.mark.parametrize(("tile_rows", "chunk_count"), [(75, 4), (25, 12)])
def test_large_country_block_is_chunked_by_name_length(
    spark, monkeypatch, tile_rows, chunk_count
):
    # The company names are synthetic and 12 to 24 characters long.
    names = [*make_company_names(1_200), *make_company_names(30)]
    records = make_records_df(spark, [(i, name, "US") for i, name in enumerate(names)])
    single_tile_counts = blocked_pair_counts(records, COUNTRY_RULE, [NAME_COMPARISON])
    length_ranges = []
    original_tile_counts = matching.tile_counts

    def tile_counts_spy(tiling, comparisons):
        chunks = tiling.placed()[0].groupBy(TILE, SIDE)
        length_range_df = chunks.agg(F.max(F.length(NAME)) - F.min(F.length(NAME)))
        length_ranges.extend(row[-1] for row in length_range_df.collect())
        return original_tile_counts(tiling, comparisons)

    monkeypatch.setattr(matching, "tile_counts", tile_counts_spy)
    with configured(spark, {TILE_ROWS.setting: tile_rows}):
        assert (
            blocked_pair_counts(records, COUNTRY_RULE, [NAME_COMPARISON])
            == single_tile_counts
        )
    assert len(length_ranges) == chunk_count**2
    assert max(length_ranges) <= 4


def test_large_block_of_null_names_counts_all_pairs(spark, tight_limits):
    records = make_records_df(spark, [(i, None, "US") for i in range(200)])
    weighted_records = records.withColumn(RECORDS, F.lit(1))
    counts = blocked_pair_counts(weighted_records, COUNTRY_RULE, [NAME_COMPARISON])
    assert counts == {(0,): math.comb(200, 2)}
