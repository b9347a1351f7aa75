import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import document_sizes, draw_mix, plan_mix
from firmfold.llm.mixing import shard_quotas, allocate_word_targets, source_names
from tests.llm.support import with_extra_columns
from tests.support.results import assert_rows, collect_tuples


def make_corpus_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "doc_id bigint, source string, text string"
    )


def reference_allocation(sizes: dict, weights: dict, total_words: float) -> dict:
    """Allocate words by weight, capping sources at twice their size and redistributing excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        per_weight = (total_words - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            s: 2 * sizes[s] for s in uncapped if weights[s] * per_weight > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weights[source] * per_weight for source in uncapped
            }
        capped |= over_cap
    return capped


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 999), st.integers(1, 5))),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_word_targets_match_iterative_redistribution(sources, volume):
    sizes, weights = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    targets = {
        n: float(target)
        for n, target in allocate_word_targets(sizes, weights, volume, 2).items()
    }
    assert targets == pytest.approx(
        reference_allocation(sizes, weights, volume * sum(sizes.values()))
    )


@pytest.mark.parametrize("shards", [1, 2, 7, 64, 2_000])
def test_shard_quotas_assign_each_block_once_and_balance_shards(shards):
    block_counts = np.array([700, 0, 1, 299])
    quotas = (
        zip(*shard_quotas(block_counts, shards, shard, 5)) for shard in range(shards)
    )
    assignments = [
        [start + n for start, count in ranges for n in range(count)]
        for ranges in quotas
    ]
    assert sorted(block for blocks in assignments for block in blocks) == list(
        range(1_000)
    )
    assert max(map(len, assignments)) - min(map(len, assignments)) <= 1


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = [
        shard_quotas(np.array([30, 70]), 5, 3, seed)[1][0] for seed in range(3_000)
    ]
    assert np.mean(counts) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


@pytest.mark.usefixtures("any_pieces")
def test_mix_is_deterministic_and_meets_targets_in_balanced_shuffled_shards(spark):
    rng = random.Random(1)
    weights = {"hot": 1, "mid": 2, None: 5}
    sources = rng.choices(["hot", "mid", None, "unwanted"], [12, 6, 1, 1], k=4_000)
    word_counts = [rng.randrange(40) for _ in sources]
    docs_df = make_corpus_df(
        spark, ((n, source, "w " * word_counts[n]) for n, source in enumerate(sources))
    )

    def run_mix(df):
        plan = plan_mix(document_sizes(df), weights, volume=0.8, max_passes=2)
        return plan, collect_tuples(draw_mix(df, plan).drop("text"))

    plan, sampled_rows = run_mix(docs_df)
    sizes = {
        s: sum(
            size for size, doc_source in zip(word_counts, sources) if doc_source == s
        )
        for s in weights
    }
    words_by_source = Counter()
    words_by_shard = Counter()
    for doc_id, source, _, shard, _ in sampled_rows:
        words_by_source[source] += word_counts[doc_id]
        words_by_shard[shard, source] += word_counts[doc_id]
    assert words_by_source == pytest.approx(
        reference_allocation(sizes, weights, 0.8 * sum(word_counts)), abs=20
    )
    assert [plan.quotas[source].passes for source in weights] == [0, 1, 2]
    assert all(
        words_by_shard[n, "mid"] == pytest.approx(words_by_source["mid"] / 8, rel=0.3)
        for n in range(8)
    )

    doc_counts = Counter(row[0] for row in sampled_rows)
    assert {(row[0], row[2]) for row in sampled_rows} == {
        (n, e) for n in doc_counts for e in range(doc_counts[n])
    }
    first_shard = [row for row in sampled_rows if row[3] == 0]
    assert [row[4] for row in first_shard] == list(range(len(first_shard)))
    assert (
        sum(a[1] != b[1] for a, b in zip(first_shard, first_shard[1:]))
        > len(first_shard) / 3
    )
    assert Counter(run_mix(docs_df.repartition(3))[1]) == Counter(sampled_rows)


def test_skips_oversized_document_that_would_exceed_target(spark):
    rows = [(n, "a", "w " * (100_000 if n % 10 == 0 else 100)) for n in range(30)]
    sizes_df = document_sizes(make_corpus_df(spark, rows))
    for seed in range(3):
        plan = plan_mix(sizes_df, {"a": 1}, volume=0.005, seed=seed)
        assert_rows(draw_mix(sizes_df, plan).groupBy().sum("size"), [(1_500,)])


def test_fills_shortfall_from_whole_source_after_skipping_oversized_document(spark):
    sources = ["a", "b", "c", "d", None]
    rows = [
        (10_000 * source_idx + n, source, 100 if n else 900_000)
        for source_idx, source in enumerate(sources)
        for n in range(1_001)
    ]
    sizes_df = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, size bigint"
    )
    plan = plan_mix(sizes_df, dict.fromkeys(sources, 1), volume=0.09)
    assert_rows(
        draw_mix(sizes_df, plan).groupBy("source").sum("size"),
        [(s, 90_000) for s in sources],
    )


def test_mixing_handles_edge_cases(spark):
    rows = [(1, "b", "x\xa0y\x0bz"), (2, "b", None), (3, "É", " "), (None, None, "w")]
    rows += [(4, "B", "w")] * 2
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows), "size", "rank", "shard", "block", "document"
    )
    sizes_df = document_sizes(docs_df)
    assert_rows(
        sizes_df.drop("source"), [(1, 2), (2, 0), (3, 0), (None, 1), (4, 1), (4, 1)]
    )
    assert source_names(sizes_df) == ["B", "b", "É", None]

    plan = plan_mix(
        sizes_df, dict.fromkeys(source_names(sizes_df), 1), volume=9, max_passes=2
    )
    mixed_df = draw_mix(docs_df, plan)
    assert sorted(mixed_df.columns) == sorted([*docs_df.columns, "epoch", "position"])
    assert_rows(
        mixed_df.select("doc_id", "rank"), [(n, "mine") for n in (1, 2, None, 4, 4)] * 2
    )
    assert draw_mix(docs_df.limit(0), plan_mix(sizes_df.limit(0), {"b": 1})).isEmpty()
