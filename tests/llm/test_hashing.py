"""Test the vectorised hashing kernels against reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.hashing.shingles import (
    SimilarityPrefilter,
    probability_jaccard,
    shingle_sets,
)
from firmfold.llm.hashing.sketches import minhash, prob_minhash, tune_bands
from firmfold.llm.hashing.words import (
    PUNCTUATION_SPLITTER,
    WHITESPACE_SPLITTER,
    HashedWords,
    split_batches,
)
from tests.llm import support

TEXTS = st.lists(
    st.text("abAÉé1.’中 \n\t\x1c\x85\xa0\u3000\x00😀", max_size=20), max_size=6
)
SMALL_VOCAB_TEXTS = st.lists(st.sampled_from("ab"), max_size=40).map(" ".join)


def make_shingle_sets(*texts: str, weighted: bool = True):
    return shingle_sets(HashedWords(pa.array(texts)), 5, weighted)


@pytest.mark.parametrize(
    ("splitter", "word"),
    [(WHITESPACE_SPLITTER, r"\S+"), (PUNCTUATION_SPLITTER, "中|[abé1]+")],
)
@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(splitter, word, texts):
    expected = [re.findall(word, text.lower()) for text in texts]
    words = HashedWords(pa.array(["skipped", *texts])[1:], splitter)
    assert words.counts.tolist() == list(map(len, expected))
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_split_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * 3_000_000, *[""] * 5_000, *["y" * 400_000] * 7]}
    )
    slices = list(split_batches([batch, batch[:0]], "text"))
    assert pa.concat_batches(slices) == batch
    assert (
        len(slices[0]) == 1 and max(map(len, slices)) <= 2_048 and len(slices[-1]) <= 3
    )


@settings(deadline=None)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS)
def test_similarity_matches_reference_and_prefilter_is_upper_bound(a, b):
    expected = support.probability_jaccard(*map(support.shingle_weights, (a, b)))
    assert probability_jaccard(make_shingle_sets(a, b), 0, 1) == pytest.approx(expected)
    assert (
        SimilarityPrefilter(make_shingle_sets(a, b)).bounds(0, np.array([1]))[0]
        >= expected - 1e-12
    )

    set_a, set_b = (set(support.shingle_weights(text)) for text in (a, b))
    unweighted_bounds = SimilarityPrefilter(
        make_shingle_sets(a, b, weighted=False)
    ).bounds(0, np.array([1]))
    assert unweighted_bounds[0] == pytest.approx(
        len(set_a & set_b) / len(set_a | set_b)
    )


def test_signature_agreement_rate_estimates_similarity():
    phrase = support.random_text(1, 12)
    texts = [
        f"{phrase} " * 40 + support.random_text(2, 30),
        f"{phrase} " * 15 + support.random_text(3, 30),
    ]
    agreement = {}
    for sketch, weighted in ((prob_minhash, True), (minhash, False)):
        shingles = make_shingle_sets(*texts, weighted=weighted)
        agreement[weighted] = np.mean(np.equal(*sketch(shingles, 4_000)))
        assert agreement[weighted] == pytest.approx(
            probability_jaccard(shingles, 0, 1), abs=0.025
        )
    assert agreement[True] > agreement[False] + 0.15


@pytest.mark.parametrize("sketch", [prob_minhash, minhash])
def test_signature_is_independent_of_batch(sketch):
    texts = ["", "one", support.random_text(1, 9), support.random_text(2, 5_000)]
    unbatched = np.concatenate([sketch(make_shingle_sets(text), 120) for text in texts])
    assert np.array_equal(sketch(make_shingle_sets(*texts), 120), unbatched)


@pytest.mark.parametrize("sketch", [prob_minhash, minhash])
def test_tuned_lsh_bands_detect_pairs_at_threshold(sketch):
    bands = tune_bands(0.8, 1e-4, 128)
    assert bands.miss_chance(0.8) <= 1e-4 and bands.miss_chance(0.3) > 0.9
    pairs = [
        support.random_text(seed, num_words)
        for seed in range(500)
        for num_words in (44, 54)
    ]
    keys = bands.keys(sketch(make_shingle_sets(*pairs), bands.signature_size))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert np.mean(keys[::2] == keys[1::2]) == pytest.approx(0.8**bands.rows, abs=0.02)


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 1e-9, 16)
