import json
import math

import pytest

from firmfold.columns import COUNTRY, NAME
from firmfold.conditions import get_referenced_columns, level_from_sql, rules_from_sql
from firmfold.model import HAND_SET_MODEL, Model
from firmfold.operators.blocking import covering_rules
from firmfold.operators.scoring import matching_columns
from firmfold.settings import (
    COUNTRY_RULE,
    DEFAULT_COMPARISONS,
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    EXACT,
    NAME_COMPARISON,
    BlockingRule,
    Comparison,
    Level,
    Settings,
    edit_rule,
    prefix_rule,
)
from firmfold.sources.documents import (
    bundled_settings,
    load_model,
    load_settings,
    save_model,
    settings_from_document,
)
from tests.support.sessions import make_records_df


def make_conditional_rules(condition: str) -> list[BlockingRule]:
    return [BlockingRule(("a",), condition=f"({condition})")]


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        (
            f"l.{NAME}[:2] = r.{NAME}[:2] AND l.{COUNTRY} = r.{COUNTRY}",
            [prefix_rule(2)],
        ),
        (
            f"{COUNTRY}_r == {COUNTRY}_l and LEVENSHTEIN({NAME}_r, {NAME}_l) <= 3",
            [edit_rule(3)],
        ),
        (
            "((l.a = r.a) AND (b_l = b_r AND c_l = c_r))",
            [BlockingRule(("a", "b", "c"))],
        ),
        (
            "a_l = a_r AND b_l = b_r OR c_l = c_r",
            [BlockingRule(("a", "b")), BlockingRule(("c",))],
        ),
        (
            "a_l = a_r AND (b_l = 1 OR b_r = 2)",
            make_conditional_rules("b_l = 1 OR b_r = 2"),
        ),
        (
            "a_l = a_r AND b_l = 'l.x AND ('",
            make_conditional_rules("b_l = 'l.x AND ('"),
        ),
        (
            "b_l BETWEEN 1 AND 2 AND a_l = a_r",
            make_conditional_rules("b_l BETWEEN 1 AND 2"),
        ),
        ("a_l = a_r AND NOT b_l = b_r", make_conditional_rules("NOT b_l = b_r")),
        ("a_l = a_r AND b_l = c_l", make_conditional_rules("b_l = c_l")),
        (
            "a_l = a_r AND b_l = c_r",
            [BlockingRule(("a",), None, "(b_l = c_r)", "array(b, c)")],
        ),
        (
            "LEFT(L.a, 2) = left(A_R,2) AND b_l <=> b_r",
            [BlockingRule(("LEFT(a, 2)", "array(b)"))],
        ),
        (f"4 > levenshtein(l.{NAME}, r.{NAME})", [BlockingRule(max_edits=3)]),
        (
            "arrays_overlap(f(l.a, ','), f(r.a, ','))",
            [BlockingRule(overlap="f(a, ',')")],
        ),
    ],
)
def test_sql_is_split_into_join_keys_and_residual_condition(sql, expected):
    assert rules_from_sql(sql) == expected


@pytest.mark.parametrize(
    "sql", ["a_l < a_r", "a_l = b_l", "a_l = a_r OR b_l <> b_r", "1 = 1"]
)
def test_rule_requiring_cross_join_is_rejected(sql):
    with pytest.raises(ValueError, match="compare all records"):
        rules_from_sql(sql)


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("else", Level("x")),
        ("(r.city = l.city)", Level("x", EXACT)),
        ("jaro_winkler_sim(city_l, city_r) >= .8", Level("x", "jaro_winkler", 0.8)),
        ("jaro_winkler_sim(city_l, city_l) >= .8", None),
        ("jaro_winkler_sim(city_l, city_r) > .8", None),
        ("lower(city_l) = lower(city_r)", None),
    ],
)
def test_simple_sql_cutoffs_are_parsed_as_measures(sql, expected):
    assert level_from_sql(sql, "city", "x") == (expected or Level("x", condition=sql))


def test_covering_rules_drops_redundant_rules():
    assert covering_rules(DEFAULT_RULES) == [COUNTRY_RULE]
    template_rules = bundled_settings("template").blocking_rules
    assert covering_rules(template_rules) == [prefix_rule(2), edit_rule(3)]
    independent_rules = [prefix_rule(2), prefix_rule(3, same_country=False)]
    assert covering_rules(independent_rules) == independent_rules


def test_referenced_columns_exclude_literals_and_function_names():
    rule = BlockingRule(("lower(city)",), condition="zip_l <> 'street'")
    assert get_referenced_columns([rule], [], ["street", "lower", "zip", "city"]) == [
        "zip",
        "city",
    ]


def test_levels_without_m_split_the_remaining_probability():
    assert NAME_COMPARISON.starting_m == pytest.approx((0.01, *[0.04 / 6] * 6, 0.95))
    comparison_without_m = Comparison("a", "a", (Level("same", EXACT), Level("other")))
    assert comparison_without_m.starting_m == pytest.approx((0.05, 0.95))


def test_hand_set_model_links_exact_and_near_exact_names():
    assert set(HAND_SET_MODEL.passing(DEFAULT_COMPARISONS, 0.5)) == {
        (7, 1),
        (6, 1),
        (7, 0),
    }
    weight = HAND_SET_MODEL.weights(DEFAULT_COMPARISONS)[7, 1]
    assert weight == pytest.approx(math.log2(0.01 / 0.99 * 0.95 / 0.0001 * 0.9 / 0.02))


def test_threshold_is_inclusive_and_zero_m_gives_zero_probability():
    comparison = Comparison("a", "a", (Level("same", EXACT), Level("other")))
    model = Model(m={"a": (0.0, 1.0)}, u={"a": (0.5, 1.0)}, prior=0.5)
    assert model.probabilities([comparison]) == {(0,): 0.0, (1,): 0.5}
    assert list(model.passing([comparison], 0.5)) == [(1,)]


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: Level("x", "soundex"), "unknown measure"),
        (lambda: Level("x", "jaro_winkler", 1.5), "cut-off"),
        (lambda: Comparison("a", "a", (Level("same", EXACT),)), "catch-all"),
        (lambda: edit_rule(-1), "negative"),
        (lambda: Settings(prior=1), "prior"),
        (lambda: Settings(blocking_rules=()), "at least one"),
        (lambda: Settings(comparisons=(NAME_COMPARISON,) * 2), "must differ"),
        (lambda: Model({"a": (0.5, 0.5)}, {"a": (1.0, 0.0)}), "positive"),
        (lambda: HAND_SET_MODEL.passing(DEFAULT_COMPARISONS, 1.1), "threshold"),
        (
            lambda: HAND_SET_MODEL.weights(bundled_settings("template").comparisons),
            "levels",
        ),
        (lambda: settings_from_document({"blocking": []}), "Unknown keys .*blocking"),
        (lambda: settings_from_document({"link_type": "link_only"}), "dedupe_only"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_settings_file_overrides_only_specified_defaults(spark, tmp_path):
    document = {"blocking_rules": [f"l.{COUNTRY} = r.{COUNTRY}"], "max_iterations": 7}
    (tmp_path / "settings.json").write_text(json.dumps(document))
    loaded = load_settings(spark, str(tmp_path / "settings.json"))
    assert loaded == Settings((COUNTRY_RULE,), max_iterations=7)
    assert settings_from_document({}) == DEFAULT_SETTINGS


_EXACT_MATCH_LEVELS = [{"measure": EXACT}, {}]


@pytest.mark.parametrize(
    "document",
    [
        {"blocking_rules": ["l.city = r.city"]},
        {"blocking_rules": [f"l.{COUNTRY} = r.{COUNTRY} AND l.city < r.city"]},
        {
            "comparisons": [
                {"column_name": "city", "comparison_levels": _EXACT_MATCH_LEVELS}
            ]
        },
    ],
)
def test_settings_referencing_unknown_column_are_rejected(spark, document):
    with pytest.raises(ValueError, match="city"):
        matching_columns(make_records_df(spark, []), settings_from_document(document))


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "model.json")
    save_model(spark, HAND_SET_MODEL, path)
    assert load_model(spark, path) == HAND_SET_MODEL
    with pytest.raises(FileExistsError):
        save_model(spark, HAND_SET_MODEL, path)
