"""The insults in this file and their obfuscated variants are synthetic test data."""

import random
import re
from itertools import product

import pytest

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from firmfold.llm.toxicity.folding import normalise_words
from firmfold.llm.toxicity.lexicon import (
    DEFAULT_LEXICON,
    TOXICITY_THRESHOLD,
    LexiconMatcher,
)
from tests.llm.support import documents, random_text, with_extra_columns
from tests.support.results import assert_rows
from tests.support.sessions import get_query_plan

STARTER_MATCHER = LexiconMatcher(DEFAULT_LEXICON)
SYNTHETIC_SLURS = ("grakmul", "grakmulen", "grakmulish", "snorvet", "thrundik")


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ïdíöt",
        "id\u200biot",
        "idio7!!!",
    ],
)
def test_obfuscated_words_are_normalised(disguised):
    assert normalise_words(f"you, {disguised}.") == ["you", "idiot"]


def test_numbers_and_trailing_symbols_are_not_mapped_to_letters():
    assert normalise_words("455 cost $5, scum$$$ $cum") == [
        "455",
        "cost",
        "5",
        "scum",
        "scum",
    ]


def test_rates_match_brute_force_term_counts():
    terms = ["ab", "ab*", "b a", "a a", "bb*"]
    exception = "a ab b"
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), (exception,)))
    rng = random.Random(1)

    def find_spans(term: str, text: str) -> list[tuple[int, int]]:
        pattern = rf"\b{term[:-1]}" if term.endswith("*") else rf"\b{term}\b"
        return [match.span(1) for match in re.finditer(f"(?=({pattern}))", text)]

    for _ in range(200):
        text = " ".join(
            rng.choices(["a", "b", "ab", "abb", "bb", "cab"], k=30) + ["c"] * 1_920
        )
        exception_spans = find_spans(exception, text)
        counts = [
            sum(
                all(start < a or b < end for a, b in exception_spans)
                for start, end in find_spans(t, text)
            )
            for t in terms
        ]
        expected = {
            term_index: count / 20 for term_index, count in enumerate(counts) if count
        }
        assert matcher.rates(text) == pytest.approx(expected)


def test_exceptions_and_word_boundaries_prevent_false_positives():
    harmless = "An oxymoron: the pond scum in the trash cans smelled of jerk chicken."
    assert (
        STARTER_MATCHER.score(harmless)
        == STARTER_MATCHER.score("")
        < TOXICITY_THRESHOLD
    )
    assert STARTER_MATCHER.score(f"{harmless} You are trash.") > TOXICITY_THRESHOLD


def test_score_depends_on_term_rate_over_full_text():
    neutral = random_text(1, 100_000)
    insults = " stupid worthless idiot"
    assert (
        STARTER_MATCHER.score(neutral + insults)
        < TOXICITY_THRESHOLD
        < STARTER_MATCHER.score(neutral + insults * 1_000)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fifth document has slurs not in the default lexicon."""
    rng = random.Random(2)
    texts = [
        " ".join(
            [random_text(n, 80), *rng.choices(SYNTHETIC_SLURS, k=0 if n % 5 else 3)]
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    docs = documents(spark, [*enumerate(texts), (3, None)])
    return with_extra_columns(docs, "toxic"), create_local_dataframe(
        spark, labels, "doc_id long, toxic int"
    )


def test_learned_lexicon_classifies_held_out_documents(corpus):
    docs, labels = corpus
    lexicon = learn_lexicon(docs, labels)
    non_toxic_ids = drop_toxic(docs.filter("doc_id >= 300"), lexicon).select("doc_id")
    assert_rows(non_toxic_ids, [(n,) for n in range(300, 500) if n % 5])
    assert (
        LexiconMatcher(lexicon).score("what a stup1d gr4kmulest") > TOXICITY_THRESHOLD
    )
    assert learn_lexicon(docs.union(docs).repartition(3), labels) == lexicon


def test_near_duplicate_toxic_documents_do_not_add_neutral_words_to_lexicon(
    spark, corpus
):
    docs, labels = corpus
    long_text = " ".join([random_text("long", 2_000), *SYNTHETIC_SLURS * 15])
    ids = range(1_000, 1_150)
    near_duplicates = documents(
        spark, ((n, f"{long_text} {random_text(n, 10)}") for n in ids)
    )
    toxic_labels = create_local_dataframe(
        spark, [(n, 1) for n in ids], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(
        docs.select("doc_id", "text").union(near_duplicates), labels.union(toxic_labels)
    )
    assert {
        term[:3] for term in lexicon.weights.keys() - DEFAULT_LEXICON.weights.keys()
    } == {slur[:3] for slur in SYNTHETIC_SLURS}
    non_toxic_ids = drop_toxic(docs.filter("doc_id >= 300"), lexicon).select("doc_id")
    assert_rows(non_toxic_ids, [(n,) for n in range(300, 500) if n % 5])


def test_all_terms_with_sufficient_support_are_fitted(spark):
    slurs = ["".join(letters) + "grakmul" for letters in product("chjqxyrst", repeat=3)]
    toxic_texts = [
        " ".join(random.Random(n).sample(slurs, len(slurs))) for n in range(10)
    ]
    texts = toxic_texts + [random_text(n, 700) for n in range(40)]
    labels = create_local_dataframe(
        spark, [(n, int(n < 10)) for n in range(50)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(documents(spark, enumerate(texts)), labels)
    assert (
        len(lexicon.weights) > 9 * len(slurs) and set(slurs) <= lexicon.weights.keys()
    )


def test_sample_without_both_classes_leaves_lexicon_unchanged(corpus):
    docs, labels = corpus
    assert learn_lexicon(docs, labels, max_examples=1) == DEFAULT_LEXICON
    assert learn_lexicon(docs.limit(0), labels) == DEFAULT_LEXICON


def test_null_empty_and_duplicate_rows_are_scored_without_shuffle(spark):
    rows = [(1, None), (None, ""), *[(2, "idiot")] * 2]
    docs = with_extra_columns(documents(spark, rows), "toxicity")
    scored = score_toxicity(docs)
    assert scored.columns == docs.columns and "Exchange" not in get_query_plan(scored)
    assert_rows(
        scored.select("doc_id", "toxicity"),
        [(n, STARTER_MATCHER.score(t or "")) for n, t in rows],
    )
    assert_rows(
        drop_toxic(docs).select("doc_id", "toxicity"), [(1, "mine"), (None, "mine")]
    )
    assert score_toxicity(docs.limit(0)).isEmpty()
    assert drop_toxic(docs, Lexicon({})).count() == 4
