r"""Test the cluster reports against a small hand-computed example. All companies are fictional.

Match graph, with scores on the edges::

    1 --0.9-- 2        5 --0.7-- 6        7
     \       /
     0.8   0.6
       \   /
         3 --0.5-- 4
"""

from datetime import UTC, datetime

import pytest

from firmfold.queries import clusters, jobs
from tests.support import made_up_tables
from tests.support.results import assert_rows

NOW = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    names = ["Ant", "Bee", "Cat", "Brelvane", "Eel", "Fox", "Gnu", "***"]
    matches = [
        (1, 2, 0.9),
        (2, 1, 0.2),
        (3, 1, 0.8),
        (2, 3, 0.6),
        (3, 4, 0.5),
        (5, 6, 0.7),
    ]
    non_matches = [(1, 4, 0.25), (6, 7, 0.45), (7, 8, 1.0), (7, 7, 1.0), (4, 5, None)]
    reviews = [(1, 2, False), (4, 3, False), (7, 5, True), (6, 7, None)]
    mentions = [
        "Brelvane",
        "brelvane x",
        "Brelvane X Ltd Co",
        "Quorstav",
        "QUORSTAV",
        "Quorstavs",
    ]
    rows_by_table = {
        "company_records": [
            (n, f"c{n}", name, "us", "web") for n, name in enumerate(names, 1)
        ],
        "pair_scores": [(*pair, NOW) for pair in matches + non_matches],
        "pair_reviews": [(n, *review, "desk", NOW) for n, review in enumerate(reviews)],
        "legacy_clusters": [
            (1, 10),
            (2, 10),
            (3, 11),
            (4, 12),
            (5, 12),
            (6, 12),
            (7, 13),
            (8, 13),
        ],
        "company_mentions": [
            (*row, "US", "web", "d", NOW, NOW) for row in enumerate(mentions)
        ],
    }
    return made_up_tables.write(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_hub_records(spark, tables):
    expected = [
        (3, "cat", "US", 3, 1, 1 / 3),
        (1, "ant", "US", 2, 1, 1.0),
        (2, "bee", "US", 2, 1, 1.0),
        (4, "brelvane", "US", 1, 0, None),
    ]
    assert_rows(clusters.hub_records(spark, tables, top=4), expected)


def test_cluster_cohesion(spark, tables):
    expected = [(1, 4, 4, 4 / 6, 0.5, 0.7, 1), (5, 2, 1, 1.0, 0.7, 0.7, 0)]
    assert_rows(clusters.cluster_cohesion(spark, tables), expected)


def test_changes_against_legacy_clusters(spark, tables):
    expected = [
        (10, 1, 2, "merged", True),
        (11, 1, 1, "merged", True),
        (12, 1, 1, "mixed", False),
        (12, 5, 2, "split", True),
        (13, 7, 1, "same", True),
    ]
    assert_rows(clusters.cluster_changes(spark, tables), expected)


def test_review_verdicts_override_scores(spark, tables):
    cluster_by_id = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}
    expected = [
        (node_id, cluster, node_id in (1, 2))
        for node_id, cluster in cluster_by_id.items()
    ]
    assert_rows(clusters.cluster_with_reviews(spark, tables), expected)


def test_threshold_is_raised_only_for_oversized_clusters(spark, tables):
    split = [(1, 1, 2, 0.9), (2, 1, 2, 0.9), (3, 3, 1, 0.9), (4, 4, 1, 0.6)]
    unchanged = [(5, 5, 2, 0.5), (6, 5, 2, 0.5), (7, 7, 1, 0.5)]
    assert_rows(
        clusters.split_oversized_clusters(spark, tables, max_size=2), split + unchanged
    )


def test_company_is_unknown_only_if_no_name_variant_matches(spark, tables):
    assert_rows(jobs.unknown_companies(spark, tables), [(3, "quorstavs", "US", 3, 2)])
