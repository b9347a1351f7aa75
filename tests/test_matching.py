"""Tests that blocking and pair comparison match brute force under every execution strategy."""

from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME, PAIR, RECORDS
from firmfold.conditions import rules_from_sql
from firmfold.functions.rows import create_local_dataframe
from firmfold.limits import TILE_ROWS
from firmfold.model import HAND_SET_MODEL
from firmfold.operators.blocking import candidate_pairs, pairs_for_rule
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.matching import (
    find_best_matches,
    count_patterns,
    count_patterns_by_rule,
    graded_pairs,
    match_links,
)
from firmfold.operators.scoring import match_to_known, predict
from firmfold.reports.blocking import rule_costs
from firmfold.settings import (
    COUNTRY_COMPARISON,
    COUNTRY_RULE,
    DEFAULT_COMPARISONS,
    NAME_COMPARISON,
    BlockingRule,
    Comparison,
    Level,
    Settings,
    all_patterns,
    edit_rule,
    prefix_rule,
)
from firmfold.storage.scratch import materialize
from tests.support.brute_force import (
    Record,
    as_records,
    components,
    edit_distance,
    name_level,
    pairs_where,
    same_country,
)
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, get_query_plan, make_records_df

# One blocking rule of each type, paired with its equivalent Python predicate.
RULES = {
    "prefix": (
        prefix_rule(3, same_country=False),
        lambda a, b: a.name[:3] == b.name[:3],
    ),
    "edits": (
        edit_rule(2),
        lambda a, b: same_country(a, b) and edit_distance(a.name, b.name) <= 2,
    ),
    "overlap": (
        BlockingRule(overlap=f"split({NAME}, ' ')"),
        lambda a, b: bool(set(a.name.split(" ")) & set(b.name.split(" "))),
    ),
    "condition": (
        BlockingRule((COUNTRY,), condition=f"contains({NAME}_l, {NAME}_r)"),
        lambda a, b: same_country(a, b) and (a.name in b.name or b.name in a.name),
    ),
}


def with_country_level(condition: str) -> tuple:
    levels = (Level("Same", condition=condition), Level("Different"))
    return NAME_COMPARISON, replace(COUNTRY_COMPARISON, levels=levels)


# The default comparisons, plus equivalents with one level written in SQL: a key equality, which
# can be evaluated in tiles, and arbitrary SQL, which forces the row-based strategy.
COMPARISONS_BY_STRATEGY = {
    "tiles": DEFAULT_COMPARISONS,
    "keys": with_country_level(f"split({COUNTRY}_l, '') = split({COUNTRY}_r, '')"),
    "rows": with_country_level(f"NOT {COUNTRY}_l <> {COUNTRY}_r"),
}

# Typical user-written SQL rules, mapped to equivalent Python predicates.
# ``initial`` is null for names that start with "b".
SQL_RULES = {
    f"L.{COUNTRY} = R.{COUNTRY.upper()}": same_country,
    f"SUBSTR(l.{NAME},1,2) = substr(r.{NAME}, 1, 2)": lambda a, b: a.name[:2]
    == b.name[:2],
    "l.initial <=> r.initial": lambda a, b: a.name[0] == b.name[0],
    f"l.{NAME} = reverse(r.{NAME})": lambda a, b: a.name == b.name[::-1],
    f"levenshtein(l.{NAME}, r.{NAME}) < 4": lambda a, b: edit_distance(a.name, b.name)
    < 4,
}

GAMMAS = ["gamma_name", "gamma_country"]
PROBABILITIES = HAND_SET_MODEL.probabilities(DEFAULT_COMPARISONS)


def pattern(a: Record, b: Record) -> tuple[int, int]:
    return name_level(a.name, b.name), int(same_country(a, b))


@pytest.fixture(scope="module")
def spellings(odd_records):
    return materialize(distinct_spellings(odd_records))


@pytest.mark.usefixtures("any_limits")
def test_candidate_pairs_are_unique_and_attributed_to_first_matching_rule(odd_records):
    rules, predicates = zip(*RULES.values())
    expected = [
        (a.id, b.id, [predicate(a, b) for predicate in predicates].index(True))
        for a, b in pairs_where(
            as_records(odd_records), lambda *p: any(f(*p) for f in predicates)
        )
    ]
    assert_rows(
        candidate_pairs(odd_records, rules).select(*PAIR, "match_key"), expected
    )


@pytest.mark.parametrize("sql", SQL_RULES)
def test_sql_blocking_rule_matches_python_predicate(odd_records, sql):
    records = odd_records.withColumn("initial", F.expr(f"nullif(left({NAME}, 1), 'b')"))
    expected = [
        (a.id, b.id) for a, b in pairs_where(as_records(odd_records), SQL_RULES[sql])
    ]
    assert expected
    scored = predict(
        records, HAND_SET_MODEL, Settings(tuple(rules_from_sql(sql))), threshold=0
    )
    assert_rows(scored.select(*PAIR), expected)


def test_rule_costs_attributes_pairs_to_first_matching_rule_for_all_rule_types(
    odd_records,
):
    rule_cases = [RULES[kind] for kind in ("edits", "prefix", "overlap", "condition")]
    rules, predicates = zip(*rule_cases, (COUNTRY_RULE, same_country))
    pairs_by_rule = [
        set(pairs_where(as_records(odd_records), predicate)) for predicate in predicates
    ]
    totals = [
        len(set().union(*pairs_by_rule[:count])) for count in range(len(rules) + 1)
    ]
    assert_rows(
        rule_costs(odd_records, rules).select(
            "match_key", "pairs", "new_pairs", "total_pairs"
        ),
        [
            (n, len(pairs), totals[n + 1] - totals[n], totals[n + 1])
            for n, pairs in enumerate(pairs_by_rule)
        ],
    )


@pytest.mark.parametrize("tile_rows", [2_048, 300])
def test_duplicate_names_add_matches_without_extra_comparisons(
    spark, monkeypatch, tile_rows
):
    input_counts = []

    def spy_graded_pairs(df, *args):
        input_counts.append(df.count())
        return graded_pairs(df, *args)

    monkeypatch.setattr("firmfold.operators.scoring.graded_pairs", spy_graded_pairs)
    names = [*["brelvane"] * 400, "brelvane x", "ox", *["brelvane"] * 600]
    records = make_records_df(
        spark, [(record_id, name, "US") for record_id, name in enumerate(names)]
    )
    with configured(spark, {TILE_ROWS.setting: tile_rows}):
        pairs = predict(records, HAND_SET_MODEL).filter("unique_id_l < unique_id_r")
    counts = pairs.groupBy(f"{NAME}_l", f"{NAME}_r").agg(F.count_distinct(*PAIR))
    duplicate, variant = names[399:401]
    assert_rows(
        counts,
        [
            (duplicate, duplicate, 499_500),
            (duplicate, variant, 400),
            (variant, duplicate, 600),
        ],
    )
    assert input_counts == [3]


@pytest.mark.parametrize("crowd", [0, 150])
def test_materialized_tables_do_not_exceed_input_row_count(spark, monkeypatch, crowd):
    materialized_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("firmfold.operators.scoring.materialize", spy_materialize)
    names = [f"brelvane pumps branch {n % 80}" for n in range(100)]
    names += ["brelvane pumps branch"] * crowd
    records = make_records_df(
        spark, [(record_id, name, "US") for record_id, name in enumerate(names)]
    )
    with configured(spark, {TILE_ROWS.setting: 100}):
        pairs = predict(records, HAND_SET_MODEL).select(*PAIR)
    assert_rows(pairs, combinations(range(len(names)), 2))
    assert max(materialized_counts) <= len(names)


@pytest.mark.parametrize("kind", RULES)
def test_pairs_for_rule_joins_two_tables(odd_records, kind):
    rule, predicate = RULES[kind]
    left = odd_records.filter(f"{ID} < 500")
    right = odd_records.filter(f"{ID} > 300")
    expected = [
        (a.id, b.id)
        for a, b in product(*map(as_records, (left, right)))
        if predicate(a, b)
    ]
    assert_rows(pairs_for_rule(left, rule, right).select(*PAIR), expected)


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("route", COMPARISONS_BY_STRATEGY)
def test_graded_pairs_filters_to_requested_patterns(odd_records, route):
    target_patterns = {(7, 0), (6, 1), (4, 1), (3, 0), (3, 1)}
    overlap_rule, shares_token = RULES["overlap"]
    pairs = pairs_where(
        as_records(odd_records), lambda *p: same_country(*p) or shares_token(*p)
    )
    expected = [
        (a.id, b.id, *pattern(a, b))
        for a, b in pairs
        if pattern(a, b) in target_patterns
    ]
    actual = graded_pairs(
        odd_records,
        [overlap_rule, COUNTRY_RULE],
        COMPARISONS_BY_STRATEGY[route],
        target_patterns,
    )
    assert_rows(actual.select(*PAIR, *GAMMAS), expected)


@pytest.mark.parametrize("route", COMPARISONS_BY_STRATEGY)
def test_graded_pairs_is_empty_when_no_patterns_are_requested(odd_records, route):
    assert graded_pairs(
        odd_records, [COUNTRY_RULE], COMPARISONS_BY_STRATEGY[route], []
    ).isEmpty()


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("kind", RULES)
def test_pattern_counts_on_distinct_spellings_match_record_level_counts(
    odd_records, spellings, kind
):
    rule, predicate = RULES[kind]
    counts = Counter(
        pattern(a, b) for a, b in pairs_where(as_records(odd_records), predicate)
    )
    expected = [(*gammas, pair_count) for gammas, pair_count in counts.items()]
    assert_rows(count_patterns(spellings, rule, DEFAULT_COMPARISONS), expected)


def test_equality_levels_are_counted_from_group_sizes_and_nulls_never_match(
    odd_records, spellings
):
    def get_initial(record: Record) -> str | None:
        return None if record.name[0] == "u" else record.name[0]

    initial_comparison = replace(COUNTRY_COMPARISON, name="initial", column="initial")
    with_initial = spellings.withColumn(
        "initial", F.expr(f"nullif(left({NAME}, 1), 'u')")
    )
    rule = BlockingRule((f"length({NAME})",))
    counts_df = count_patterns(
        with_initial, rule, [initial_comparison, COUNTRY_COMPARISON]
    )
    expected_counts = Counter(
        (
            int(get_initial(a) is not None and get_initial(a) == get_initial(b)),
            int(same_country(a, b)),
        )
        for a, b in pairs_where(
            as_records(odd_records), lambda a, b: len(a.name) == len(b.name)
        )
    )
    assert_rows(
        counts_df,
        [(*gammas, pair_count) for gammas, pair_count in expected_counts.items()],
    )
    assert "Join" not in get_query_plan(counts_df) and "Arrow" not in get_query_plan(
        counts_df
    )


@pytest.mark.parametrize(
    ("further", "holds", "in_tiles"),
    [
        ("", lambda longer, shorter: True, True),
        (
            f" AND length({NAME}_r) >= 8",
            lambda longer, shorter: len(shorter) >= 8,
            True,
        ),
        (f" AND length({NAME}_l) > 8", lambda longer, shorter: len(longer) > 8, False),
    ],
)
def test_prefix_matches_are_counted_in_tiles_when_supported(
    spark, further, holds, in_tiles
):
    names = [
        "b",
        "ox",
        "ox",
        "brelvan",
        "brelvane",
        "brelvane",
        "brelvane x",
        "brelvane y",
    ]
    levels = (
        Level("Continued", condition=f"startswith({NAME}_l, {NAME}_r){further}"),
        Level("No"),
    )
    records = make_records_df(
        spark, [(record_id, name, "US") for record_id, name in enumerate(names)]
    )
    comparisons = [replace(NAME_COMPARISON, levels=levels)]
    counts_df = count_patterns(distinct_spellings(records), COUNTRY_RULE, comparisons)
    expected = Counter(
        int(b.startswith(a) and holds(b, a)) for a, b in combinations(names, 2)
    )
    assert_rows(counts_df, expected.items())
    assert ("Join" not in get_query_plan(counts_df)) == in_tiles


def test_multi_column_equality_is_counted_without_join_and_nulls_never_match(spark):
    addresses = [
        ("1", 11),
        ("1", 11),
        ("11", 1),
        ("1", None),
        ("1", None),
        (None, 1),
        (None, 1),
    ]
    rows = [(record_id, 1, *address) for record_id, address in enumerate(addresses)]
    spellings = create_local_dataframe(
        spark, rows, f"{ID} long, {RECORDS} long, street string, house int"
    )
    levels = (
        Level("Same", condition="street_l = street_r AND house_l = house_r"),
        Level("No"),
    )
    address_comparison = Comparison("address", "street", levels)
    counts_df = count_patterns(
        spellings.withColumn(COUNTRY, F.lit("US")), COUNTRY_RULE, [address_comparison]
    )
    assert_rows(counts_df, [(1, 1), (0, 20)])
    assert "Join" not in get_query_plan(counts_df)


def test_overlapping_rules_count_each_pair_under_first_matching_rule(
    odd_records, spellings
):
    rules = [prefix_rule(1), prefix_rule(3, same_country=False)]
    counts = Counter(
        (0 if same_country(a, b) else 1, *pattern(a, b))
        for a, b in pairs_where(
            as_records(odd_records), lambda a, b: a.name[0] == b.name[0]
        )
        if same_country(a, b) or a.name[:3] == b.name[:3]
    )
    expected = [(*key, pair_count) for key, pair_count in counts.items()]
    assert_rows(count_patterns_by_rule(spellings, rules, DEFAULT_COMPARISONS), expected)
    new_pairs = [(n, sum(row[-1] for row in expected if row[0] == n)) for n in (0, 1)]
    assert_rows(
        rule_costs(odd_records, rules).select("match_key", "new_pairs"), new_pairs
    )


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("route", COMPARISONS_BY_STRATEGY)
def test_match_links_preserves_connected_components(odd_records, spellings, route):
    match_patterns = {(7, 1), (6, 1), (5, 1)}
    matches = pairs_where(
        as_records(odd_records), lambda a, b: pattern(a, b) in match_patterns
    )
    component_by_id = components((a.id, b.id) for a, b in matches)
    expected = {
        n: component_by_id[n]
        for n, *_ in collect_tuples(spellings)
        if n in component_by_id
    }
    links = match_links(
        spellings, [COUNTRY_RULE], COMPARISONS_BY_STRATEGY[route], match_patterns
    )
    assert components(collect_tuples(links)) == expected


def test_match_links_returns_one_link_per_row_for_fully_connected_tile(spark):
    similar_records = make_records_df(
        spark, [(n, f"brelvane pumps branch {n}", "US") for n in range(1_500)]
    )
    links = match_links(similar_records, [COUNTRY_RULE], DEFAULT_COMPARISONS, [(6, 1)])
    assert links.count() == 1_500
    assert set(components(collect_tuples(links)).values()) == {0}


def test_long_names_are_compared_without_truncation(spark):
    prefix = "brelvane pumps " * 40
    names = [prefix + "a" * 600, prefix + "a" * 599 + "b", prefix + "z" * 600]
    records = make_records_df(
        spark, [(record_id, names[record_id % 3], "US") for record_id in range(300)]
    )
    level_counts = predict(records, HAND_SET_MODEL).groupBy("gamma_name").count()
    assert_rows(level_counts, [(7, 3 * 4_950), (6, 100 * 100)])


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("route", COMPARISONS_BY_STRATEGY)
def test_best_match_has_highest_probability_with_ties_broken_by_smallest_id(
    odd_records, route
):
    records, expected = as_records(odd_records), []
    for a in records:
        if candidates := [b for b in records if b != a and same_country(a, b)]:
            best = min(
                candidates, key=lambda b, a=a: (-PROBABILITIES[pattern(a, b)], b.id)
            )
            expected.append(
                (a.id, best.id, *pattern(a, best), PROBABILITIES[pattern(a, best)])
            )
    assert_rows(
        find_best_matches(
            odd_records, [COUNTRY_RULE], COMPARISONS_BY_STRATEGY[route], PROBABILITIES
        ),
        expected,
    )


@pytest.mark.usefixtures("any_limits")
def test_match_to_known_returns_best_id_or_null_when_unmatched(spark):
    names = {9: "brelvane pumps", 4: "brelvane pumps", 2: "brelvane pump"}
    known_records = make_records_df(
        spark, [(record_id, name, "US") for record_id, name in names.items()]
    )
    incoming_rows = [(n, "brelvane pumps", "US") for n in range(30)]
    incoming_rows += [
        (30, "brelvane pumpz", "US"),
        (31, "brelvane pumps", "DE"),
        (32, "ox", "US"),
    ]
    matches = match_to_known(
        make_records_df(spark, incoming_rows),
        distinct_spellings(known_records),
        HAND_SET_MODEL,
    )
    assert_rows(matches.select(ID, "best_id"), enumerate([*[4] * 30, 2, None, None]))


def test_settings_control_predict_output_columns(spark):
    records = make_records_df(spark, [(2, "ox", "US"), (10, "ox", "US")])
    settings = Settings(retain_matching_columns=False, retain_bayes_factors=True)
    scored = predict(records, HAND_SET_MODEL, settings)
    score_columns = ["bf_name", "bf_country", "match_weight", "match_probability"]
    assert scored.columns == [*PAIR, "match_key", *GAMMAS, *score_columns]
    assert_rows(scored.select(*PAIR, "bf_name", "bf_country"), [(2, 10, 9_500.0, 45.0)])


def test_string_ids_are_ordered_lexicographically(spark):
    records = make_records_df(
        spark, [("2", "ox", "US"), ("10", "ox", "US")], id_type="string"
    )
    assert_rows(predict(records, HAND_SET_MODEL).select(*PAIR), [("10", "2")])


def test_blocking_excludes_null_keys_and_supports_array_keys(spark):
    names = ["b a", "a b", "a b", "a b", "a c"]
    records = make_records_df(spark, [(n, name, "US") for n, name in enumerate(names)])
    records = records.withColumn("city", F.expr(f"if({ID} IN (2, 3), NULL, 'x')"))
    rule = BlockingRule(("city", f"sort_array(split({NAME}, ' '))"))
    actual = graded_pairs(
        records, [rule], [NAME_COMPARISON], all_patterns([NAME_COMPARISON])
    )
    assert_rows(actual.select(*PAIR), [(0, 1)])
