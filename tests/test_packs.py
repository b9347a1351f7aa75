"""Pack comparisons return exact results per tile while pruning most candidate pairs.

All company names in this file are synthetic.
"""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from firmfold.columns import COUNTRY, NAME, RECORDS
from firmfold.functions import sequences
from firmfold.functions.local_graphs import union_components
from firmfold.functions.measures import PrefixMatch, Jaccard, JaroWinkler
from firmfold.joins.packs import PairComparator, Pack
from firmfold.joins.tiles import BOTH, LEFT, RIGHT, SIDE, TILE
from firmfold.settings import (
    DEFAULT_COMPARISONS,
    Comparison,
    all_patterns,
    name_comparison,
)
from tests.support import brute_force


def make_company_names(
    count: int, letters: str = "abcdefghiklmnoprstuvwz"
) -> list[str]:
    rng = random.Random(1)
    stems = ("".join(rng.choices(letters, k=rng.randint(8, 20))) for _ in range(count))
    return [f"{stem} ltd" for stem in stems]


def make_single_tile_pack(names: list[str]) -> Pack:
    name_counts = Counter(names).items()
    rows = [
        {NAME: name, RECORDS: count, TILE: 0, SIDE: BOTH} for name, count in name_counts
    ]
    return Pack(pa.RecordBatch.from_pylist(rows), [TILE])


def level_counts(names: list[str], comparison: Comparison) -> Counter:
    counts = PairComparator([comparison], all_patterns([comparison])).counts(
        make_single_tile_pack(names)
    )
    return Counter(dict(enumerate(counts.tolist())))


def spy_on_result_sizes(monkeypatch, target: type, method_name: str) -> list[int]:
    """Patch a method and return a list that records the result size of each call."""
    sizes, original = [], getattr(target, method_name)

    def spy(*args):
        result = original(*args)
        sizes.append(result.size)
        return result

    monkeypatch.setattr(target, method_name, spy)
    return sizes


def test_prefix_match_agrees_with_startswith():
    texts = [
        None,
        "",
        "a",
        "ab",
        "ab",
        "abc",
        "abd",
        "b",
        "a𠮷",
        "a𠮷b",
        "a\U0010ffff",
        None,
    ]
    expected = [
        None not in (a, b) and (a.startswith(b) or b.startswith(a))
        for a, b in product(texts, repeat=2)
    ]
    measure = PrefixMatch(pa.array(texts))
    full_slice = slice(None)
    assert (
        measure.between(*np.divmod(np.arange(len(expected)), len(texts))).tolist()
        == expected
    )
    assert measure.may_reach(1, full_slice, full_slice).ravel().tolist() == expected


def test_clear_non_matches_are_counted_without_enumerating_pairs(monkeypatch):
    compared_sizes = spy_on_result_sizes(monkeypatch, PairComparator, "_patterns")
    names = [
        *make_company_names(300),
        *make_company_names(20),
        *make_company_names(3),
        *(f"{name} x" for name in make_company_names(9)),
    ]
    expected = Counter(
        brute_force.name_level(*p, (0.92,), ()) for p in combinations(names, 2)
    )
    assert level_counts(names, name_comparison((0.92,), ())) == expected
    assert sum(compared_sizes) < 0.02 * expected.total()


def test_sets_are_merged_only_if_both_have_rare_characters(monkeypatch):
    merged_sizes = spy_on_result_sizes(monkeypatch, Jaccard, "_of_short_pairs")
    han_names = [
        "".join(chr(0x4E00 + start + n) for n in range(10)) for start in range(0, 90, 2)
    ]
    names = [*make_company_names(200, letters="abcdefgh"), *han_names]
    expected = Counter(
        brute_force.name_level(*p, (), (0.6,)) for p in combinations(names, 2)
    )
    assert level_counts(names, name_comparison((), (0.6,))) == expected
    assert 0 < sum(merged_sizes) < 0.1 * expected[1]


@pytest.mark.parametrize(
    "letters", ["ab", "aabcde 𠮷", "".join(map(chr, range(0x4E00, 0x4E50)))]
)
@pytest.mark.parametrize("longest", [0, 1, 3, 12, 40, 90])
def test_narrow_keeps_pairs_exactly_at_cutoff(letters, longest):
    rng = random.Random(longest)
    texts = [
        "".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(230)
    ]
    measure = JaroWinkler(pa.array(sorted(texts, key=len)))
    scores = measure.between(*np.divmod(np.arange(230 * 230), 230)).reshape(230, 230)
    for rows, columns in product([slice(70), slice(70, None), slice(None)], repeat=2):
        slice_scores = scores[rows, columns]
        for cutoff in rng.choices(
            np.unique(slice_scores[slice_scores > 0]).tolist() or [1.0], k=6
        ):
            candidate_mask = measure.narrow(
                np.ones(slice_scores.shape, bool), cutoff, rows, columns
            )
            assert candidate_mask[slice_scores >= cutoff].all()


def test_low_cutoff_still_prunes_most_pairs(monkeypatch):
    scored_sizes = spy_on_result_sizes(monkeypatch, JaroWinkler, "between")
    names = make_company_names(300)
    expected = Counter(
        brute_force.name_level(*p, (0.85, 0.7), ()) for p in combinations(names, 2)
    )
    assert level_counts(names, name_comparison((0.85, 0.7), ())) == expected
    assert sum(scored_sizes) < 0.15 * expected.total()


def test_histogram_is_exact_across_slabs_without_enumerating_blocking_key_matches(
    monkeypatch,
):
    monkeypatch.setattr("firmfold.joins.packs._SLAB_ROWS", 150)
    monkeypatch.setattr("firmfold.joins.packs._SLAB_COLUMNS", 100)
    rows = [
        {
            NAME: name,
            COUNTRY: "US",
            RECORDS: 1 + n % 3,
            TILE: 0,
            SIDE: LEFT if n % 2 else RIGHT,
        }
        for n, name in enumerate(make_company_names(580))
    ]
    expected = Counter()
    for a, b in product(rows[::2], rows[1::2]):
        expected[brute_force.name_level(a[NAME], b[NAME]), 1] += a[RECORDS] * b[RECORDS]
    compared_sizes = spy_on_result_sizes(monkeypatch, PairComparator, "_patterns")
    pack = Pack(pa.RecordBatch.from_pylist(rows), [TILE])
    patterns = all_patterns(DEFAULT_COMPARISONS)
    counts = PairComparator(DEFAULT_COMPARISONS, patterns).counts(pack)
    assert counts.tolist() == [expected[pattern] for pattern in patterns]
    assert sum(compared_sizes) < 0.2 * 290**2


def test_training_counts_are_exact_for_a_billion_duplicates():
    num_records = 10**9 + 7
    names = ["brelvane", "brelvane x", "ox"]
    comparison = name_comparison()
    rows = [{NAME: name, RECORDS: num_records, TILE: 0, SIDE: BOTH} for name in names]
    pack = Pack(pa.RecordBatch.from_pylist(rows), [TILE])
    counts = (
        PairComparator([comparison], all_patterns([comparison])).counts(pack).tolist()
    )
    assert counts == [
        2 * num_records**2,
        *[0] * 5,
        num_records**2,
        3 * num_records * (num_records - 1) // 2,
    ]


@pytest.mark.parametrize(("lowest", "screened_share"), [(1, 0.3), (4, 1.2), (6, 1.2)])
def test_links_are_exact_when_pairs_within_a_large_cluster_are_skipped(
    monkeypatch, lowest, screened_share
):
    pack = make_single_tile_pack(
        [
            *make_company_names(5_000, letters="abcdefghiklmnopr"),
            "ox",
            "ox",
            "가람",
            "가람솔",
        ]
    )
    comparator = PairComparator(
        [name_comparison()], [(gamma,) for gamma in range(lowest, 8)]
    )
    roots = np.arange(len(pack.rows))
    matched = np.zeros(len(pack.rows), bool)
    for left, right, _ in comparator.graded_pairs(pack):
        matched[left] = matched[right] = True
        union_components(roots, left, right)
    prefilter_sizes = spy_on_result_sizes(monkeypatch, JaroWinkler, "may_reach")
    assert np.array_equal(
        comparator.links(pack), [roots[matched], np.flatnonzero(matched)]
    )
    assert sum(prefilter_sizes) < screened_share * len(pack.rows) ** 2 / 2


def test_comparators_sharing_a_pack_preprocess_names_once(monkeypatch):
    names = [*make_company_names(60), *(f"{name} x" for name in make_company_names(9))]
    comparators = [
        PairComparator([name_comparison((cutoff,), ())], [(1,)])
        for cutoff in (0.7, 0.9)
    ]
    expected = [
        comparator.links(make_single_tile_pack(names)) for comparator in comparators
    ]
    preprocessed_sizes = spy_on_result_sizes(monkeypatch, sequences, "_as_texts")
    shared_pack = make_single_tile_pack(names)
    assert all(
        map(
            np.array_equal,
            (comparator.links(shared_pack) for comparator in comparators),
            expected,
        )
    )
    assert preprocessed_sizes == [len(names)]
