"""Exact, brute-force top-k inner product search with term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards, both of bounded size. For every
(block, shard) tile, an inverted index is built over the shard, each query term adds its weighted
postings to a dense score array, and a partial selection keeps k candidates per query. Only those
are shuffled and merged. Integer arithmetic makes the scores, and therefore the ties, exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.limits import Limit

# Number of weights per candidate shard and per query block.
SHARD_WEIGHTS = Limit("spark.firmfold.llm.shardWeights", 2_000_000)

# Minimum number of weights counted per vector, which also bounds the rows per shard.
_MIN_WEIGHTS = 32

# Terms in at least this fraction of a shard's rows are stored as dense arrays and added in one pass.
_DENSE_FRACTION = 0.25

_INT = np.iinfo(np.int32)
_LONG = np.iinfo(np.int64)


def quantized_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each dense ``embedding`` to a sparse ``vector`` of floor(scale * x), with ``vec_id``.

    Embeddings that are null or contain a null, NaN or infinity are dropped. Weights are clamped to
    the bigint range.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)

    def quantize_entry(x: Column, term: Column) -> Column:
        scaled = F.least(
            F.greatest(x * scale, F.lit(float(_LONG.min))), F.lit(float(_LONG.max))
        )
        return F.struct(term.alias("term"), F.floor(scaled).alias("weight"))

    entries = F.filter(
        F.transform(embedding, quantize_entry), lambda entry: entry["weight"] != 0
    )
    return embeddings.filter(is_finite).select(
        "vec_id", F.map_from_entries(entries).alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, *, skip_own: bool = False
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` that maps integer terms to integer
    weights; other columns are not read.

    skip_own: exclude candidates with the same id as the query.

    Ranks start at 1 and ties go to the smaller id. If there are fewer than k candidates, all are
    returned; those sharing no term with the query score 0. Rows with a null id or vector are
    ignored, and null weights count as 0. Duplicate candidates are ranked separately; queries with
    the same id share one ranking. Scores are clamped to the bigint range.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _to_array_columns(queries)
    candidates = _to_array_columns(candidates)
    num_blocks = _pieces(queries, max(k, _MIN_WEIGHTS))
    num_shards = _pieces(candidates, _MIN_WEIGHTS)
    num_shards = max(
        num_shards, queries.sparkSession.sparkContext.defaultParallelism // num_blocks
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64), *_search_tile(block, shard, k, skip_own)]
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_groups = _assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _to_array_columns(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("map<bigint, bigint>")
    )
    array_exprs = "map_keys(vector) AS terms", "map_values(vector) AS weights"
    return typed.dropna(subset="vec_id").selectExpr("vec_id", *array_exprs)


def _pieces(vectors: DataFrame, min_weights: int) -> int:
    weight_count = vectors.agg(
        F.sum(F.greatest(F.size("terms"), F.lit(min_weights)))
    ).first()[0]
    return math.ceil((weight_count or 1) / SHARD_WEIGHTS.of(vectors.sparkSession))


def _assign_tiles(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate each one to every partition of the other input.

    Hashing in the Spark partition id spreads out duplicate rows too. Null vectors are assigned to
    no tile; an explicit filter would be pushed down and compute every vector a second time.
    """
    row_hash = F.xxhash64("vec_id", F.spark_partition_id())
    replica_ids = F.when(
        F.isnotnull("terms"), F.sequence(F.lit(0), F.lit(num_replicas - 1))
    )
    return vectors.select(
        "*",
        F.pmod(row_hash, F.lit(num_partitions)).cast("int").alias(partition_col),
        F.explode(replica_ids).alias(replica_col),
    )


class _InvertedIndex:
    """Maps each term to its posting list: the candidates that contain it and their weights."""

    def __init__(self, shard: pa.Table):
        term_lists = shard["terms"].combine_chunks()
        terms = _numbers(term_lists.flatten())
        rows = pc.list_parent_indices(term_lists).to_numpy()
        weights = _numbers(pc.list_flatten(shard["weights"]))
        order = np.argsort(terms)
        self._size = len(shard)
        self._heaviest = np.abs(weights.astype(float)).max(initial=1)
        self._rows, self._weights = rows[order], weights[order].astype(
            _narrowest_int_type(self._heaviest)
        )
        self._terms, counts = np.unique(terms, return_counts=True)
        self._offsets = np.r_[0, np.cumsum(counts)]
        self._dense: dict[int, np.ndarray] = {}
        for term_index in np.flatnonzero(
            counts >= _DENSE_FRACTION * self._size
        ).tolist():
            posting_rows, posting_weights = self._postings(term_index)
            self._dense[term_index] = np.zeros(self._size, posting_weights.dtype)
            self._dense[term_index][posting_rows] = posting_weights

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of one query with every candidate."""
        dtype = _narrowest_int_type(
            np.abs(weights.astype(float)).sum() * self._heaviest
        )
        term_indices = np.searchsorted(self._terms, terms)
        is_match = (term_indices < np.searchsorted(self._terms, terms, "right")) & (
            weights != 0
        )
        scores = np.zeros(self._size, dtype)
        for term_index, weight in zip(
            term_indices[is_match].tolist(), weights[is_match].tolist()
        ):
            posting_rows, posting_weights = self._postings(term_index)
            scores[posting_rows] += posting_weights.astype(dtype, copy=False) * weight
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if dtype is object
            else scores
        )

    def _postings(self, term_index: int) -> tuple[np.ndarray | slice, np.ndarray]:
        if term_index in self._dense:
            return slice(None), self._dense[term_index]
        posting_slice = slice(self._offsets[term_index], self._offsets[term_index + 1])
        return self._rows[posting_slice], self._weights[posting_slice]


def _numbers(values: pa.Array) -> np.ndarray:
    return (values.fill_null(0) if values.null_count else values).to_numpy()


def _narrowest_int_type(max_magnitude: float) -> type:
    """Return the narrowest safe integer dtype, or ``object`` (Python ints) if int64 may overflow."""
    return (
        np.int32
        if max_magnitude < _INT.max
        else np.int64 if max_magnitude < _LONG.max / 2 else object
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> Iterator[np.ndarray]:
    if not (len(block) and len(shard)):
        return
    shard = shard.sort_by("vec_id")
    candidate_ids = shard["vec_id"].to_numpy()
    index = _InvertedIndex(shard)
    for query_id, terms, weights in zip(
        block["vec_id"].to_numpy(), block["terms"], block["weights"]
    ):
        scores = index.scores(_numbers(terms.values), _numbers(weights.values))
        skip_start = candidate_ids.searchsorted(query_id)
        skip_count = (
            candidate_ids.searchsorted(query_id, "right") - skip_start
            if skip_own
            else 0
        )
        top_indices = _top_k_indices(
            np.delete(scores, slice(skip_start, skip_start + skip_count)), k
        )
        top_indices += skip_count * (top_indices >= skip_start)
        yield np.stack(
            [
                np.full(len(top_indices), query_id),
                candidate_ids[top_indices],
                scores[top_indices],
            ]
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.r_[
        np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)
    ][:k]
