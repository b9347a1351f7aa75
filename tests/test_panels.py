"""Panels return exact counts for large tiles while comparing few pairs individually.

All company names in this file are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmfold.columns import COUNTRY, NAME, RECORDS
from firmfold.functions import panels
from firmfold.functions.measures import Jaccard, JaroWinkler
from firmfold.joins import packs
from firmfold.joins.packs import PairComparator, Pack
from firmfold.joins.tiles import BOTH, LEFT, RIGHT, SIDE, TILE
from firmfold.settings import (
    CONTINUES,
    DEFAULT_COMPARISONS,
    NAME_COMPARISON,
    Comparison,
    Level,
    all_patterns,
    name_comparison,
)
from tests.support import brute_force
from tests.test_packs import (
    spy_on_result_sizes,
    make_company_names,
    level_counts,
    make_single_tile_pack,
)

HAN = "".join(map(chr, range(0x4E00, 0x4F00)))
ALPHABETS = {
    "two": "ab",
    "few": "aabcdefg 𠮷",
    "mixed": "abcdeklmno " * 300 + HAN,
    "many": HAN,
}


@pytest.fixture
def small_panels(monkeypatch) -> None:
    """Lower the size limits so a few hundred rows span multiple panels, strips and column batches."""
    monkeypatch.setattr(packs, "_LEAST_PANEL_ROWS", 20)
    monkeypatch.setattr(packs, "_LEAST_PANEL_PARTNERS", 5)
    monkeypatch.setattr(packs, "_MOST_PANEL_ROWS", 90)
    monkeypatch.setattr(packs, "_PANEL_COLUMNS", 25)
    monkeypatch.setattr(packs, "_STRIP_ROWS", 40)


def texts_with_typos(count: int, letters: str, max_length: int) -> list[str]:
    rng, texts = random.Random(max_length), []
    while len(texts) < count:
        chars = rng.choices(letters, k=rng.randint(1, max_length))
        for _ in range(5):
            texts.append("".join(chars))
            chars.insert(
                rng.randrange(len(chars)), chars.pop(rng.randrange(len(chars)))
            )
            chars[rng.randrange(len(chars))] = rng.choice(letters)
            chars = chars[: max(len(chars) - rng.choice([0, 0, 1, 4]), 1)]
    return texts


def brute_force_counts(comparator: PairComparator, pack: Pack) -> Counter:
    counts = Counter()
    for left, right, patterns in comparator.graded_pairs(pack):
        counts.update(
            dict(enumerate(np.bincount(patterns, pack.record_pairs(left, right))))
        )
    return counts


@pytest.mark.parametrize("alphabet", ALPHABETS)
@pytest.mark.parametrize("longest", [1, 3, 8, 17, 33, 64])
@pytest.mark.parametrize("kind", [JaroWinkler, Jaccard.of_characters, Jaccard.of_words])
def test_panel_assigns_correct_level_to_pairs_exactly_at_cutoff(
    monkeypatch, kind, longest, alphabet
):
    monkeypatch.setattr(panels, "_HEAD_COST", 0)
    texts = sorted(texts_with_typos(150, ALPHABETS[alphabet], longest), key=len)
    measure = kind(pa.array(texts))
    rows = np.arange(150)
    lengths = np.char.str_len(texts)
    scores = measure.between(*np.divmod(np.arange(150 * 150), 150)).reshape(150, 150)
    distinct_scores = np.unique(scores[scores > 0])
    rows_by_window = [
        rows[lengths // 2 == half_length] for half_length in np.unique(lengths // 2)
    ]
    for quantiles in ([0, 0.5, 1], [0.6, 0.7], [0.85, 0.9], [0.97]):
        cutoffs = np.unique(np.quantile(distinct_scores, quantiles, method="nearest"))
        panel = panels.create_panel(measure, cutoffs, rows)
        for columns in [rows, *rows_by_window]:
            compute_levels = panel.against(columns)
            for row_slice in (slice(0, 70), slice(70, 150)):
                pair_mask = np.less_equal.outer(lengths[row_slice], lengths[columns])
                expected = (scores[row_slice, columns, None] >= cutoffs).sum(axis=2)
                assert np.array_equal(
                    compute_levels(row_slice, pair_mask)[pair_mask], expected[pair_mask]
                )


def test_panel_counts_match_brute_force(small_panels):
    names = [
        *texts_with_typos(200, ALPHABETS["few"], 80),
        *make_company_names(60),
        *make_company_names(20),
        *make_company_names(3),
    ]
    expected = Counter(brute_force.name_level(*pair) for pair in combinations(names, 2))
    assert level_counts(names, NAME_COMPARISON) == expected


@pytest.mark.parametrize("measure", [CONTINUES, "jaccard_tokens", "jaro_winkler"])
def test_each_pair_in_mixed_tiles_is_counted_once(small_panels, measure):
    rng = random.Random(2)
    names = [*texts_with_typos(300, ALPHABETS["few"], 75), "", None]
    tile_sides = [(0, BOTH), (1, LEFT), (1, RIGHT)] * 6 + [
        (2, BOTH),
        (3, LEFT),
        (4, RIGHT),
    ]
    rows = [
        {
            NAME: rng.choice(names + names[-2:] * 5),
            COUNTRY: "US" if tile else rng.choice(["US", "US", "DE", None]),
            "street": rng.choice(["elm", "elm row", "oak row", "", None]),
            RECORDS: rng.choice([1, 1, 2, 1_000]),
            TILE: tile,
            SIDE: side,
        }
        for tile, side in tile_sides * 19
    ]
    street_comparison = Comparison(
        "street", "street", (Level("Alike", measure, 0.5), Level("Other"))
    )
    comparisons = [
        *DEFAULT_COMPARISONS,
        name_comparison((0.6,), (0.5,), name="loose"),
        street_comparison,
    ]
    comparator = PairComparator(comparisons, set(all_patterns(comparisons)))
    pack = Pack(pa.RecordBatch.from_pylist(rows), [TILE])
    assert Counter(dict(enumerate(comparator.counts(pack)))) == brute_force_counts(
        comparator, pack
    )


def test_large_tile_uses_pairwise_prefilter_only_for_long_names(monkeypatch):
    names = [
        *make_company_names(1_500),
        *make_company_names(40),
        " ".join(make_company_names(9)),
    ]
    comparator = PairComparator([NAME_COMPARISON], all_patterns([NAME_COMPARISON]))
    expected = brute_force_counts(comparator, make_single_tile_pack(names))
    prefilter_sizes = spy_on_result_sizes(monkeypatch, JaroWinkler, "may_reach")
    assert level_counts(names, NAME_COMPARISON) == expected
    assert sum(prefilter_sizes) == 1_500


def test_lookup_table_size_is_bounded_when_names_share_few_parts(monkeypatch):
    monkeypatch.setattr(packs, "_MOST_TABLE_CELLS", 2_000_000)
    table_sizes = spy_on_result_sizes(monkeypatch, panels._SymbolParts, "matches")
    names = texts_with_typos(1_500, "ab", 64)
    assert level_counts(names, NAME_COMPARISON).total() == 1_500 * 1_499 // 2
    assert max(table_sizes) < 2_100_000 < sum(table_sizes)
