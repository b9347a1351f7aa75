import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import DataFrame

from firmfold.columns import CLUSTER, ID_L, ID_R
from firmfold.functions.rows import create_local_dataframe
from firmfold.graph import components as components_module
from firmfold.graph.components import ConvergenceError, connected_components
from firmfold.graph.walks import find_bridges, hops_to_root
from firmfold.storage.stores import StageStore
from tests.support.brute_force import components, shortest_path_lengths
from tests.support.results import assert_rows


def make_edges_df(spark, edges: list[tuple], id_type: str = "bigint") -> DataFrame:
    return create_local_dataframe(spark, edges, f"{ID_L} {id_type}, {ID_R} {id_type}")


def shuffled_chain(num_nodes: int) -> list[tuple[int, int]]:
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(num_nodes), num_nodes)))
    return rng.sample(edges, len(edges))


@pytest.mark.usefixtures("any_limits")
def test_connected_components_on_chain_star_and_bridged_cliques(spark):
    edges = [
        *shuffled_chain(500),
        *((2_000, spoke) for spoke in range(1_700, 2_000)),
        *combinations(range(3_000, 3_010), 2),
        *combinations(range(-10, 0), 2),
        *[(3_005, -4), (-4, 3_005), (4_000, 4_000), (2**63 - 1, -(2**63))],
    ]
    edges_with_nulls = make_edges_df(spark, [*edges, (None, 5_000), (None, None)])
    assert_rows(connected_components(edges_with_nulls), components(edges).items())


def test_connected_components_orders_string_ids_by_code_point(spark):
    edges = [("9", "10"), ("", "a"), ("\uffee", "𠮷")]
    assert_rows(
        connected_components(make_edges_df(spark, edges, "string")),
        components(edges).items(),
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_edges_df(spark, [])).isEmpty()


@pytest.mark.usefixtures("any_limits")
def test_connected_components_are_computed_per_group(spark):
    graphs = {"whole": shuffled_chain(90), "broken": shuffled_chain(90)[::2]}
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_local_dataframe(
        spark, rows, f"graph string, {ID_L} bigint, {ID_R} bigint"
    )
    expected = [
        (name, *row)
        for name, edges in graphs.items()
        for row in components(edges).items()
    ]
    assert_rows(connected_components(edges_df, by=["graph"]), expected)


@pytest.mark.usefixtures("tight_limits")
def test_unconverged_run_raises_and_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    edges = shuffled_chain(200)
    edges_df = make_edges_df(spark, edges)
    with pytest.raises(ConvergenceError):
        connected_components(
            edges_df, max_steps=1, progress=StageStore(spark, str(tmp_path))
        )

    executed_steps = []
    original_choose_merges = components_module._choose_merges
    monkeypatch.setattr(
        components_module,
        "_choose_merges",
        lambda graph, by, step: executed_steps.append(step)
        or original_choose_merges(graph, by, step),
    )
    resumed = connected_components(edges_df, progress=StageStore(spark, str(tmp_path)))
    assert_rows(resumed, components(edges).items())
    assert executed_steps[0] == 2


@pytest.fixture(scope="module")
def clustered_edges() -> list[tuple[int, int, int]]:
    """Return labeled edges for two small clusters and one too large for a single task.

    The large cluster is a hub with an attached path and cycle.
    """
    edges = [
        *((50, spoke) for spoke in range(51, 85)),
        *pairwise([84, *range(100, 125)]),
        *pairwise([110, *range(20, 30), 110]),
        *[(60, 61), (200, 201), (300, 301), (301, 302), (300, 302), (302, 303)],
    ]
    labels = components(edges)
    return [(min(edge), max(edge), labels[edge[0]]) for edge in edges]


def make_clustered_edges_df(spark, clustered_edges: list[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, clustered_edges, f"{ID_L} bigint, {ID_R} bigint, {CLUSTER} bigint"
    )


@pytest.mark.usefixtures("any_limits")
def test_hops_to_root_matches_breadth_first_search(spark, clustered_edges):
    roots = [(20, 124), (200, 201), (300, 303)]
    edges = [edge[:2] for edge in clustered_edges]
    expected = [
        row
        for _, root in roots
        for row in shortest_path_lengths(root, edges).items()
        if row[1]
    ]
    roots_df = create_local_dataframe(spark, roots, f"{CLUSTER} bigint, root bigint")
    assert_rows(
        hops_to_root(make_clustered_edges_df(spark, clustered_edges), roots_df),
        expected,
    )


@pytest.mark.usefixtures("any_limits")
def test_find_bridges_returns_edges_whose_removal_disconnects_a_cluster(
    spark, clustered_edges
):
    expected = []
    for a, b, min_node_id in clustered_edges:
        remaining_edges = [edge[:2] for edge in clustered_edges if edge[:2] != (a, b)]
        if b not in shortest_path_lengths(a, remaining_edges):
            detached_node = (
                b if min_node_id in shortest_path_lengths(a, remaining_edges) else a
            )
            expected.append(
                (
                    a,
                    b,
                    detached_node,
                    len(shortest_path_lengths(detached_node, remaining_edges)),
                )
            )
    assert_rows(find_bridges(make_clustered_edges_df(spark, clustered_edges)), expected)
