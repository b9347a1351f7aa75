import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, ID_L, ID_R, NAME
from firmfold.joins.edit_distance import pairs_by_signature, pairs_within_edits
from firmfold.joins.shared_words import shared_word_pairs
from firmfold.limits import TILE_ROWS
from firmfold.operators.similar_names import similar_names
from tests.support.brute_force import (
    Record,
    edit_distance,
    jaccard_tokens,
    jaro_winkler,
    pairs_where,
    same_country,
)
from tests.support.made_up_tables import add_typos
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, make_records_df


def make_name_variants(
    num_companies: int, num_variants: int, max_edits: int, ending: str, seed: int
) -> list[str]:
    """Generate misspelled variants of synthetic company names that share a suffix."""
    rng = random.Random(seed)
    stems = [
        "".join(rng.choices("abdeiklmnoprstuvz𠮷", k=12)) for _ in range(num_companies)
    ]
    return [
        add_typos(stem + ending, rng.randint(0, max_edits), rng)
        for stem in stems
        for _ in range(num_variants)
    ]


def make_records(names: list[str]) -> list[Record]:
    return [Record(n, name, "US" if n % 8 else "DE") for n, name in enumerate(names)]


def close(a: Record, b: Record, max_edits: int) -> bool:
    return same_country(a, b) and edit_distance(a.name, b.name) <= max_edits


NAMES = make_records(
    [
        *make_name_variants(10, 6, max_edits=3, ending=" ltd", seed=1),
        *make_name_variants(40, 1, max_edits=0, ending=" ltd", seed=2),
        *(f"branch office {number}" for number in range(95, 110)),
        *("a", "a", "b", "ab", "ba", "xyz", "abcd", "bcda", "가람", "aaaaaaa", "aaaa"),
    ]
)


@pytest.mark.parametrize(
    ("join", "max_edits", "limits"),
    [
        (pairs_within_edits, 3, None),
        (pairs_by_signature, 0, None),
        (pairs_by_signature, 1, None),
        (pairs_by_signature, 3, "tight_limits"),
    ],
)
def test_edit_distance_join_finds_all_pairs_within_limit(
    spark, request, join, max_edits, limits
):
    if limits:
        request.getfixturevalue(limits)
    pairs_df = join(make_records_df(spark, NAMES), [COUNTRY], max_edits)
    expected = [
        (a.id, b.id) for a, b in pairs_where(NAMES, lambda a, b: close(a, b, max_edits))
    ]
    assert_rows(pairs_df.select(F.least(ID_L, ID_R), F.greatest(ID_L, ID_R)), expected)


@pytest.mark.parametrize("join", [pairs_within_edits, pairs_by_signature])
def test_edit_distance_join_works_without_join_keys(spark, join):
    pairs_df = join(make_records_df(spark, NAMES), [], 1)
    close_pairs = pairs_where(NAMES, lambda a, b: edit_distance(a.name, b.name) <= 1)
    expected = [(a.id, b.id) for a, b in close_pairs]
    assert_rows(pairs_df.select(F.least(ID_L, ID_R), F.greatest(ID_L, ID_R)), expected)


def test_large_block_uses_join_strategy_with_smaller_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        "firmfold.joins.edit_distance.pairs_by_signature", lambda *_: "signatures"
    )
    records = make_records(
        make_name_variants(130, 3, max_edits=2, ending=" ltd", seed=3)
    )
    records_df = make_records_df(spark, records)
    with configured(spark, {TILE_ROWS.setting: 1}):
        assert pairs_within_edits(records_df, [COUNTRY], 3) == "signatures"
    with configured(spark, {TILE_ROWS.setting: 12}):
        pairs_df = pairs_within_edits(records_df, [COUNTRY], 3)
    expected = [
        (a.id, b.id) for a, b in pairs_where(records, lambda a, b: close(a, b, 3))
    ]
    assert_rows(pairs_df.select(F.least(ID_L, ID_R), F.greatest(ID_L, ID_R)), expected)


def test_signature_join_supports_two_tables(spark):
    left, right = NAMES[::2], NAMES[::3]
    pairs_df = pairs_by_signature(
        make_records_df(spark, left), [COUNTRY], 3, make_records_df(spark, right)
    )
    expected = [(a.id, b.id) for a, b in product(left, right) if close(a, b, 3)]
    assert_rows(pairs_df.select(ID_L, ID_R), expected)


@pytest.mark.parametrize(
    ("cutoff", "limits"), [(0.3, None), (0.7, "tight_limits"), (1.0, None)]
)
def test_shared_word_join_finds_all_pairs_meeting_jaccard_cutoff(
    spark, request, cutoff, limits
):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(3)
    vocabulary = ["ltd"] * 6 + [f"w{number}" for number in range(14)]
    texts = {
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 16))) for _ in range(160)
    }
    records = make_records(
        sorted({*texts, "alone", "w1  w2", "w2\tw1", "w1 w2 w3 rare"})
    )
    expected = [
        (a.country, a.name, b.name, jaccard_tokens(a.name, b.name))
        for a, b in pairs_where(records, same_country)
        if jaccard_tokens(a.name, b.name) >= cutoff
    ]
    assert_rows(
        shared_word_pairs(make_records_df(spark, records).drop(ID), cutoff), expected
    )


def test_similar_names_has_high_recall_and_no_false_positives(spark):
    records = make_records(
        sorted(
            {
                *make_name_variants(150, 4, max_edits=2, ending=" trading", seed=4),
                "x",
                "가",
            }
        )
    )
    expected = {
        (a.country, a.name, b.name, jaro_winkler(a.name, b.name))
        for a, b in pairs_where(records, same_country)
        if jaro_winkler(a.name, b.name) >= 0.9
    }
    names_df = make_records_df(spark, records).select(NAME, COUNTRY)
    actual = collect_tuples(similar_names(names_df))
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected)
