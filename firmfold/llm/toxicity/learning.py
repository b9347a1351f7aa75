"""Learn a lexicon from labels: select words and stems in Spark, then fit a logistic regression."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.llm.corpus import DOC_ID, TEXT, digest, sanitize_text
from firmfold.llm.near_duplicates import NEAR_COPIES
from firmfold.llm.similar_texts import cluster_similar_texts
from firmfold.llm.toxicity.folding import normalise_words
from firmfold.llm.toxicity.lexicon import DEFAULT_LEXICON, Lexicon, LexiconMatcher
from firmfold.storage.scratch import materialize, scratch_scope

_STEM_SIZES = range(3, 11)
_MAX_TERM_LENGTH = 40

# Threshold for selecting a term; about 1 in 4,000 terms reaches it by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_L2_PENALTY = 3.0
_GRADIENT_STEPS = 400

# Sum sample weights as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 24


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    max_examples: int = 200_000,
) -> Lexicon:
    """Extend and refit a lexicon so that its score estimates the probability of a toxic label.

    labels: ``doc_id`` and ``toxic``, 0 or 1. Rows with a null or any other value are ignored.
    max_examples: maximum number of labelled rows to train on, sampled deterministically.
        The limit lets them be broadcast, so the corpus is scanned once and not shuffled.

    Every term with enough evidence is fitted. Exact and near duplicates with the same label split
    the weight of one example equally. Returns ``seed_lexicon`` unchanged unless both labels occur.
    """
    sample = (
        labels.select(DOC_ID, F.col("toxic").cast("int"))
        .filter(F.col(DOC_ID).isNotNull() & F.col("toxic").isin(0, 1))
        .orderBy(F.xxhash64(DOC_ID), "toxic")
        .limit(max_examples)
    )
    labelled = docs.select(DOC_ID, TEXT).join(F.broadcast(sample), DOC_ID)
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            labelled.select(sanitize_text().alias(TEXT), "toxic").distinct()
        )
        if examples.select("toxic").distinct().count() < 2:
            return seed_lexicon
        examples = _with_near_duplicate_count(examples)
        llr_by_term = _select_toxic_terms(materialize(_word_counts(examples)))
        lexicon = replace(
            seed_lexicon,
            weights=dict.fromkeys(llr_by_term, 0.0) | dict(seed_lexicon.weights),
        )
        rates = (
            _term_rates(examples, lexicon)
            .orderBy("toxic", "terms", "rates", "family")
            .toArrow()
        )
    penalties = np.array(
        [
            _L2_PENALTY / llr_by_term.get(term, _MIN_LOG_LIKELIHOOD_RATIO)
            for term in lexicon.weights
        ]
    )
    return _fit(lexicon, rates, penalties)


def _with_near_duplicate_count(examples: DataFrame) -> DataFrame:
    """Add ``family``: the number of examples with the same label and near-duplicate cluster."""
    keyed = examples.withColumn("example", digest(F.col(TEXT)))
    members = cluster_similar_texts(keyed, NEAR_COPIES)
    sizes = members.groupBy("component", "toxic").agg(F.count("*").alias("family"))
    duplicates = members.join(
        F.broadcast(sizes.filter("family > 1")), ["component", "toxic"]
    )
    with_sizes = keyed.join(
        F.broadcast(materialize(duplicates)), ["example", "toxic"], "left"
    )
    return with_sizes.select(TEXT, "toxic", "family").fillna({"family": 1})


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute the toxic and clean document frequencies of each normalised word.

    Examples are weighted by ``1 / family``, and counts are scaled by ``_FIXED_POINT_SCALE``.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_group = defaultdict(Counter)
            group_keys = zip(batch["toxic"].to_pylist(), batch["family"].to_pylist())
            for group_key, text in zip(group_keys, batch[TEXT]):
                counts_by_group[group_key].update(set(normalise_words(text.as_py())))
            for (label, cluster_size), counts in counts_by_group.items():
                weighted = np.fromiter(counts.values(), np.int64) * max(
                    round(_FIXED_POINT_SCALE / cluster_size), 1
                )
                columns = [
                    pa.array(list(counts), pa.string()),
                    weighted * label,
                    weighted * (1 - label),
                ]
                yield pa.record_batch(columns, ["word", "toxic", "clean"])

    partial_counts = examples.mapInArrow(
        count_words, "word string, toxic bigint, clean bigint"
    )
    return _sum_label_counts(
        partial_counts.filter(F.length("word") <= _MAX_TERM_LENGTH), "word"
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_toxic_terms(word_counts: DataFrame) -> dict[str, float]:
    """Return the words and stems overrepresented in toxic texts, with their log-likelihood ratios."""
    total_toxic, total_clean = _sum_label_counts(word_counts).first()
    if not (total_toxic and total_clean):
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    stems = ", ".join(
        f"if(length(word) < {n}, NULL, left(word, {n}) || '*')" for n in _STEM_SIZES
    )
    terms = word_counts.withColumn(
        "term", F.expr(f"explode(array(word, {stems}))")
    ).dropna(subset="term")

    toxic = F.col("toxic") / _FIXED_POINT_SCALE
    clean = F.col("clean") / _FIXED_POINT_SCALE
    toxic_rate = toxic / (toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    selected_terms = (
        _sum_label_counts(terms, "term")
        .filter(toxic_rate >= min(3 * base_rate, (1 + base_rate) / 2))
        .select(
            "term",
            (toxic * F.log(toxic_rate / base_rate) + clean_llr).alias("evidence"),
        )
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return dict(selected_terms.orderBy(F.desc("evidence"), "term").collect())


def _term_rates(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count examples by label, near-duplicate count, matched terms and term rates."""

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            batch_rates = [matcher.rates(text.as_py()) for text in batch[TEXT]]
            terms = pa.array(
                [list(doc_rates) for doc_rates in batch_rates], pa.list_(pa.int32())
            )
            rates = pa.array(
                [list(doc_rates.values()) for doc_rates in batch_rates],
                pa.list_(pa.float32()),
            )
            columns = [batch["toxic"], batch["family"], terms, rates]
            yield pa.record_batch(columns, ["toxic", "family", "terms", "rates"])

    schema = "toxic int, family bigint, terms array<int>, rates array<float>"
    return (
        examples.mapInArrow(match_terms, schema)
        .groupBy("toxic", "family", "terms", "rates")
        .count()
    )


def _fit(lexicon: Lexicon, examples: pa.Table, penalties: np.ndarray) -> Lexicon:
    """Fit a logistic regression with non-negative weights by accelerated projected gradient descent.

    Each weight is L2-regularised towards its value in ``lexicon``, with the strength given in
    ``penalties``. The bias is treated as an extra term with rate 1 in every example.
    """
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["count"].to_numpy() / examples["family"].to_numpy()
    row_indices = np.r_[
        pc.list_parent_indices(examples["terms"]).to_numpy(), np.arange(len(labels))
    ]
    bias_indices = np.full(len(labels), len(penalties))
    term_indices = np.r_[pc.list_flatten(examples["terms"]).to_numpy(), bias_indices]
    rates = np.r_[pc.list_flatten(examples["rates"]).to_numpy(), np.ones(len(labels))]
    lower_bounds = np.r_[np.zeros(len(penalties)), -np.inf]
    prior = np.array([*lexicon.weights.values(), lexicon.bias])
    penalties = np.r_[penalties, 1.0]

    def sum_by_term(example_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_indices, rates * (example_values * sample_weights)[row_indices]
        )

    curvature = sum_by_term(np.bincount(row_indices, rates)) / 4 + penalties
    weights = lookahead = prior
    for step in range(_GRADIENT_STEPS):
        scores = (
            1 + np.tanh(np.bincount(row_indices, rates * lookahead[term_indices]) / 2)
        ) / 2
        gradient = sum_by_term(scores - labels) + penalties * (lookahead - prior)
        new_weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    positive_weights = {
        term: float(weight)
        for term, weight in zip(lexicon.weights, weights)
        if weight > 0
    }
    return replace(lexicon, weights=positive_weights, bias=float(weights[-1]))
