import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmfold.functions import similarity
from firmfold.functions.measures import ExactMatch, Jaro, JaroWinkler
from firmfold.functions.minhash import minhash_buckets
from firmfold.functions.rows import create_local_dataframe
from firmfold.functions.sequences import FLOAT32_TOLERANCE, Sequences
from tests.support import brute_force
from tests.support.results import collect_tuples

# A small alphabet yields many matches and transpositions. "a", "A" and "!" share a prefilter bin.
_SYMBOLS = "abcA! é𠮷\x00"
TEXTS = st.lists(
    st.text(_SYMBOLS, max_size=12)
    | st.text(_SYMBOLS, min_size=60, max_size=70)
    | st.text(),
    min_size=1,
    max_size=8,
)
FULL_SLICE = slice(None)

thorough_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def pairwise_matrix(measure, count: int) -> np.ndarray:
    return measure.between(*np.divmod(np.arange(count * count), count)).reshape(
        count, count
    )


@pytest.mark.parametrize("name", [*similarity.BATCH_MEASURES, "jaro"])
@thorough_settings
@given(texts=TEXTS)
def test_measures_match_brute_force_exactly(name, texts):
    measure = similarity.BATCH_MEASURES.get(name, Jaro)(pa.array(texts))
    expected = [[getattr(brute_force, name)(a, b) for b in texts] for a in texts]
    assert pairwise_matrix(measure, len(texts)).tolist() == expected


@pytest.mark.parametrize("name", similarity.BATCH_MEASURES)
@thorough_settings
@given(texts=TEXTS)
def test_prefilter_keeps_pairs_exactly_at_cutoff(name, texts):
    measure = similarity.BATCH_MEASURES[name](pa.array(texts))
    scores = pairwise_matrix(measure, len(texts))
    for cutoff in np.unique(scores[scores > 0]).tolist():
        assert measure.may_reach(cutoff, FULL_SLICE, FULL_SLICE)[scores >= cutoff].all()


@thorough_settings
@given(texts=TEXTS)
def test_shared_character_upper_bound_never_underestimates(texts):
    upper_bound = Sequences.of_characters(pa.array(texts)).most_shared(
        FULL_SLICE, FULL_SLICE
    )
    for (i, a), (j, b) in product(enumerate(texts), repeat=2):
        shared_count = sum(min(a.count(char), b.count(char)) for char in set(a))
        assert shared_count <= upper_bound[i, j] + FLOAT32_TOLERANCE


@pytest.mark.parametrize("name", similarity.BATCH_MEASURES)
def test_measures_handle_large_alphabets_and_long_texts(name):
    han_chars = [chr(0x4E00 + offset) for offset in range(5_000)]
    texts = [" ".join(han_chars[:300]), " ".join(han_chars[20:330]), "".join(han_chars)]
    texts += [
        "".join(han_chars[start::step][:9])
        for start in (0, 64, 4_096)
        for step in (1, 64)
    ]
    expected = [[getattr(brute_force, name)(a, b) for b in texts] for a in texts]
    measure = similarity.BATCH_MEASURES[name](pa.array(texts))
    assert pairwise_matrix(measure, len(texts)).tolist() == expected


def test_jaro_is_exact_across_batches_for_long_repetitive_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab ", k=rng.randint(30, 260))) for _ in range(24)]
    texts += ["a" * 200, "a" * 90 + "b" * 90, "b" * 150 + "a" * 40, "ab" * 70, "a", ""]
    expected = [[brute_force.jaro(a, b) for b in texts] for a in texts]
    assert pairwise_matrix(Jaro(pa.array(texts)), len(texts)).tolist() == expected


def test_prefilter_prunes_unrelated_names():
    measure = JaroWinkler(pa.array(["brelvane pumps", "quorstav ltd"]))
    assert measure.may_reach(0.9, FULL_SLICE, FULL_SLICE).tolist() == [
        [True, False],
        [False, True],
    ]


def test_exact_match_never_matches_null():
    assert pairwise_matrix(ExactMatch(pa.array([None, "a"])), 2).tolist() == [
        [0, 0],
        [0, 1],
    ]


def test_column_functions_match_published_values_and_propagate_nulls(spark):
    pairs = [
        ("martha", "marhta"),
        ("dixon", "dicksonx"),
        ("a b", "b  a"),
        ("", ""),
        (None, "a"),
    ]
    df = create_local_dataframe(spark, pairs, "a string, b string")
    result_df = df.withColumn("jaro", similarity.jaro("a", "b")).select(
        "jaro",
        similarity.add_prefix_bonus(F.col("jaro"), "a", "b"),
        *(measure("a", "b") for measure in similarity.SIMILARITIES.values()),
    )
    expected = [
        (0.944, 0.961, 0.961, 1, 0),
        (0.767, 0.813, 0.813, 0.625, 0),
        (0.528, 0.528, 0.528, 1, 1),
        (0,) * 5,
        (None,) * 5,
    ]
    assert collect_tuples(result_df) == [
        pytest.approx(row, abs=5e-4) for row in expected
    ]


def test_registers_functions_referenced_in_sql(spark):
    calls = "jaro_winkler_sim('a', 'a'), jaccard_similarity('ab', 'bc'), jaccard_tokens('a', 'a b')"
    similarity.register_sql_functions(spark, calls)
    assert tuple(spark.sql(f"SELECT {calls}").first()) == (1, 1 / 3, 0.5)


def compute_buckets(
    texts: list[str | None], hash_counts: list[int], band_counts: list[int]
) -> list:
    return minhash_buckets(
        pa.array(texts), pa.array(hash_counts), pa.array(band_counts)
    ).to_pylist()


def test_minhash_buckets_depend_only_on_character_multiset():
    (single_buckets,) = compute_buckets(["brelvane"], [2], [5])
    batch_buckets = compute_buckets(
        ["", "vanebrel", None, "가람솔", ""], [2, 2, 2, 4, 0], [5, 5, 5, 9, 1]
    )
    assert batch_buckets[1] == single_buckets
    assert [buckets and len(buckets) for buckets in batch_buckets] == [5, 5, None, 9, 1]
    assert not set(single_buckets) & set(batch_buckets[3])


def test_band_collision_rate_follows_multiset_jaccard_similarity():
    a, b = compute_buckets(
        ["aabbcdefghijklmn", "aabbcdefghijkxyz"], [2, 2], [2_000, 2_000]
    )
    assert np.mean(np.equal(a, b)) == pytest.approx((13 / 19) ** 2, abs=0.04)
