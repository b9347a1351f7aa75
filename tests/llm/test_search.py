import math
import random

import pytest
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.llm import quantized_vectors, top_k
from tests.llm.support import with_extra_columns
from tests.support.results import assert_rows
from tests.support.sessions import get_query_plan


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "vec_id bigint, vector map<bigint, bigint>"
    )


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, n, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result


@pytest.mark.usefixtures("any_pieces")
def test_top_k_matches_brute_force_and_breaks_ties_by_smaller_id(spark):
    rng = random.Random(1)
    terms = [-5, 0, 1, 2, 3, 4, 2**40]
    rows = [
        (n, {term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randrange(5))})
        for n in range(-50, 250)
    ]
    result = top_k(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        7,
        skip_own=True,
    )
    assert "Join" not in get_query_plan(result) and "Cartesian" not in get_query_plan(
        result
    )
    assert_rows(result, brute_force_top_k(rows[::4], rows, 7))


@pytest.mark.parametrize("heaviest", [3, 20_000, 2**29])
def test_common_and_rare_terms_sum_exactly_at_any_weight_magnitude(spark, heaviest):
    rng = random.Random(heaviest)

    def random_vector() -> dict[int, int]:
        terms = [0, 1, 2, *rng.sample(range(3, 200), 4)]
        return {term: rng.randint(-heaviest, heaviest) for term in terms}

    rows = [(n, random_vector()) for n in range(400)]
    queries = [*rows[::9], (400, {999: 1}), (401, dict.fromkeys(range(7), heaviest))]
    rows += [(0, random_vector()), (0, random_vector()), (402, queries[-1][1])]
    result = top_k(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 5, skip_own=True
    )
    assert_rows(result, brute_force_top_k(queries, rows, 5))


def test_scores_are_exact_beyond_double_precision_and_clamped_to_bigint_range(spark):
    candidates = make_vectors_df(
        spark, [(1, {0: 2**31 + 1}), (2, {0: 2**62}), (3, {0: -(2**62)})]
    )
    result = top_k(make_vectors_df(spark, [(1, {0: 2**31 + 1})]), candidates)
    assert_rows(
        result, [(1, 1, 2, 2**63 - 1), (1, 2, 1, (2**31 + 1) ** 2), (1, 3, 3, -(2**63))]
    )
    assert_rows(
        top_k(make_vectors_df(spark, [(1, {0: 0})]), candidates, 1), [(1, 1, 1, 0)]
    )


def test_top_k_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (1, {0: 2}),
        *[(2, {0: 3, 1: None})] * 2,
        (3, {}),
        (4, None),
        (None, {0: 9}),
    ]
    vectors = with_extra_columns(
        make_vectors_df(spark, rows), "score", "rank", "block", "shard"
    )
    result = top_k(vectors.filter("vec_id IS DISTINCT FROM 2"), vectors, skip_own=True)
    valid_queries = [rows[0], rows[3]]
    assert_rows(
        result, brute_force_top_k(valid_queries, valid_queries + [(2, {0: 3})] * 2, 10)
    )
    assert (
        top_k(vectors, vectors.limit(0)).isEmpty()
        and top_k(vectors.limit(0), vectors).isEmpty()
    )


def test_quantization_floors_values_and_drops_invalid_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = list(enumerate([[0.5, -0.0001, 0.0009, 3e38], [], *invalid_embeddings]))
    vectors = quantized_vectors(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )
    assert_rows(
        vectors.select("vec_id", F.map_keys("vector"), F.map_values("vector")),
        [(0, [0, 1, 3], [512, -1, 2**63 - 1]), (1, [], [])],
    )
