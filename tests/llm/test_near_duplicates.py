from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmfold.llm import drop_near_duplicates, near_duplicate_classes, similar_texts
from firmfold.llm.collisions import find_candidate_collisions
from firmfold.llm.similar_texts import CELL_BYTES
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    brute_force_clusters,
    with_extra_columns,
)
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured


def make_near_duplicate_texts() -> list[str | None]:
    """Return sample texts for near-duplicate clustering.

    Includes variants on both sides of the similarity threshold, a transitive chain, and
    unrelated texts that share a passage.
    """
    base = random_text("base", 120)
    chain_words = random_text("story", 400).split()
    passage = random_text("passage", 70)
    return [
        *(replace_random_words(base, n, 1 + n % 5) for n in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{random_text(n, 9 + n % 12)} {passage}" for n in range(40)),
        *(random_text(("alone", n), 60) for n in range(20)),
        *[random_text("copy", 30)] * 25,
        random_text("copy", 30).upper().replace(" ", " \n"),
        *(random_text("edge", num_words) for num_words in (44, 54)),
        *(random_text("below", num_words) for num_words in (43, 54)),
        *(
            f"{random_text('refrain', 9)} " * repeats + random_text("verse", 4)
            for repeats in (1, 6, 8, 90)
        ),
        *(None, "", " ", "two words", "Two  words", "two others"),
    ]


@pytest.mark.usefixtures("any_pieces")
def test_clusters_match_brute_force(spark):
    texts = dict(enumerate(make_near_duplicate_texts()))
    expected = [
        (n, cluster_id, n != cluster_id)
        for n, cluster_id in brute_force_clusters(texts).items()
    ]
    assert_rows(
        near_duplicate_classes(documents(spark, texts.items()).repartition(3)), expected
    )


@pytest.fixture
def tile_sizes(spark, monkeypatch):
    """Limit cells to 50 texts and yield a list that records the size of each verified tile."""
    sizes, original_verify = [], similar_texts._verify

    def verify_spy(tiled_df, similarity):
        sizes.extend(
            Counter(collect_tuples(tiled_df.select(F.explode("tiles")))).values()
        )
        return original_verify(tiled_df, similarity)

    monkeypatch.setattr(similar_texts, "_verify", verify_spy)
    with configured(spark, {CELL_BYTES.setting: 200_000}):
        yield sizes


def test_avoids_all_pairs_comparison_for_large_clusters_rewrites_and_shared_passages(
    spark, tile_sizes
):
    words = random_text(1, 200).split()
    variants = [replace_random_words(" ".join(words), n, 1) for n in range(1_500)]
    shared_passage_texts = [
        f"{random_text('passage', 100)} {random_text(('own', n), 30)}"
        for n in range(1_500)
    ]
    texts = [
        *variants,
        *shared_passage_texts,
        *(f"{text} indeed" for text in shared_passage_texts[:100]),
    ]
    texts += [
        " ".join(
            f"new{n}" if pos % 25 == 5 + n % 15 else word
            for pos, word in enumerate(words)
        )
        for n in range(1_000)
    ]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts))).drop(
        "is_duplicate"
    )
    expected = [
        *[0] * 1_500,
        *range(1_500, 3_000),
        *range(1_500, 1_600),
        *range(3_100, 4_100),
    ]
    assert_rows(clusters_df, enumerate(expected))
    assert max(tile_sizes) <= 150 and sum(tile_sizes) <= 3 * len(texts)


def test_spreads_hot_key_across_partitions_and_drops_singleton_keys(spark):
    sketches_df = spark.range(4_000).selectExpr(
        "id AS node", "array(0L, id + 1) AS keys"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        rows = collect_tuples(
            find_candidate_collisions(sketches_df).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert len({node for key, node, _ in rows if key == 0}) == 4_000 > len(rows) - 10
    assert len({partition_id for key, _, partition_id in rows if key == 0}) > 1


def test_keeps_one_row_per_cluster_in_edge_cases(spark):
    long_text = random_text("long", 60_000)
    rows = [
        *[(5, "a repeated row")] * 3,
        *[(None, "no id"), (9, "no id"), (None, "only this")],
        *[(7, "same id"), (7, "SAME id"), (7, "other text")],
        *[(2, None), (3, "")],
        *[
            (11, long_text),
            (10, replace_random_words(long_text, 1, 500)),
            (12, f"{long_text} {random_text('more', 20_000)}"),
        ],
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "digest", "seniority", "count", "document"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(n, "mine") for n in (5, 9, None, 7, 7, 2, 10, 12)]
    assert_rows(deduplicated_df.select("doc_id", "digest"), expected)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
