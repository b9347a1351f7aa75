"""Hot keys and oversized blocks are distributed across tasks without dropping or duplicating rows."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID, ID_L, ID_R
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.joins.tiles import TILE, LengthBounds, Tiling, all_pairs, join_blocks
from firmfold.limits import KEY_ROWS, MAX_PAIRS, TILE_ROWS
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, get_query_plan

pytestmark = pytest.mark.usefixtures("tight_limits")

_NO_AQE_CONF = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where half the rows have key 0, a few have null, and the rest have rare keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id div 5 END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(f"id AS {ID}", key_expr)


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 300)
    lookup_df = spark.range(0, 40, 2).selectExpr("int(id) AS key", "-id AS value")
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_rows(salted_df, collect_tuples(df.join(lookup_df, "key", how)))


def test_null_safe_join_matches_null_keys(spark):
    df = make_skewed_df(spark, 300)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], nulls_match=True)
    assert joined_df.count() == 300


@pytest.mark.parametrize(
    "columns", [[ID, "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_hot_key_is_spread_across_partitions(spark, columns):
    df = make_skewed_df(spark, 4_000).select(columns)
    with configured(spark, _NO_AQE_CONF):
        key_counts_df = df.groupBy("key").count()
        assert max_partition_share(df.join(key_counts_df, "key")) > 0.5
        assert max_partition_share(join_lookup(df, key_counts_df, ["key"])) < 0.3


def test_key_within_row_limit_is_salted_if_larger_than_a_partition(spark):
    df = make_skewed_df(spark, 20_000)
    with configured(spark, {**_NO_AQE_CONF, KEY_ROWS.setting: 20_000}):
        key_counts_df = df.groupBy("key").count()
        assert max_partition_share(join_lookup(df, key_counts_df, ["key"])) < 0.3


def test_many_hot_keys_are_each_salted_in_proportion_to_size(spark):
    df = spark.range(90_000).selectExpr("id", "if(id < 60000, id div 40, -1) AS key")
    with configured(spark, _NO_AQE_CONF):
        joined_df = join_lookup(df, df.select("key").distinct(), ["key"])
        partitions_per_key = Counter(
            key
            for key, _ in set(
                collect_tuples(joined_df.select("key", F.spark_partition_id()))
            )
        )
    assert partitions_per_key.pop(-1) == 16
    assert (
        len(partitions_per_key) == 1_500
        and 2 <= min(partitions_per_key.values())
        and max(partitions_per_key.values()) <= 8
    )


@pytest.mark.parametrize("tables", [1, 2])
def test_length_bounds_reduce_replication_without_losing_pairs(spark, tables):
    left_df = spark.range(300).selectExpr(
        f"id AS {ID}", "if(id % 3 = 0, 20, id % 50) AS length"
    )
    right_df = left_df.filter(f"{ID} < 70") if tables == 2 else None
    unpruned = Tiling(left_df, ["0"], right_df)
    pruned = Tiling(
        left_df, ["0"], right_df, LengthBounds("length", "length - 2", "length + 2")
    )
    assert pruned.placed()[0].count() < 0.5 * unpruned.placed()[0].count()
    within_bounds = "abs(length_l - length_r) <= 2"
    sorted_ids = F.sort_array(F.array(ID_L, ID_R))
    actual_df, expected_df = (
        all_pairs(tiling).filter(within_bounds).select(sorted_ids)
        for tiling in (pruned, unpruned)
    )
    assert_rows(actual_df, collect_tuples(expected_df))


def test_pair_lookup_spreads_hot_id_on_either_side(spark):
    edges_df = make_skewed_df(spark, 2_000).dropna()
    pairs_df = edges_df.union(edges_df.select("key", ID)).toDF(ID_L, ID_R)
    with configured(spark, _NO_AQE_CONF):
        joined_df = join_pair_lookup(
            pairs_df, spark.range(2_000).selectExpr(f"id AS {ID}", "-id AS value")
        )
        assert max_partition_share(joined_df) < 0.15
        assert_rows(joined_df, [(a, b, -a, -b) for a, b in collect_tuples(pairs_df)])


def test_each_pair_of_oversized_block_is_in_exactly_one_bounded_tile(spark):
    df = make_skewed_df(spark, 240)
    tiling = Tiling(df, ["key"])
    tile_sizes_df = tiling.placed()[0].groupBy(*tiling.identity).count()
    assert tile_sizes_df.agg(F.max("count")).first()[0] <= 4 * TILE_ROWS.of(spark)
    pairs = combinations(sorted(collect_tuples(df.dropna())), 2)
    actual_df = all_pairs(tiling).select(F.least(ID_L, ID_R), F.greatest(ID_L, ID_R))
    assert_rows(
        actual_df, [(a, b) for (a, key_a), (b, key_b) in pairs if key_a == key_b]
    )


def test_tile_ids_in_a_block_are_consecutive_for_even_partitioning(spark):
    five_chunk_df = spark.range(5 * TILE_ROWS.of(spark))
    (tiled_df,) = Tiling(five_chunk_df, ["id >= 0"]).placed()
    tile_ids = sorted(
        tile_id for (tile_id,) in collect_tuples(tiled_df.select(TILE).distinct())
    )
    assert tile_ids == list(range(tile_ids[0], tile_ids[0] + 15))


def test_sampled_block_sizes_preserve_all_pairs(spark):
    with configured(spark, {TILE_ROWS.setting: 400}):
        df = make_skewed_df(spark, 3_000)
        block_sizes = [
            size for _, size in collect_tuples(df.dropna().groupBy("key").count())
        ]
        assert all_pairs(Tiling(df, ["key"])).count() == sum(
            n * (n - 1) // 2 for n in block_sizes
        )


def test_rule_exceeding_max_pairs_fails_fast(spark):
    with configured(spark, {MAX_PAIRS.setting: 1_000}), pytest.raises(
        ValueError, match="on key"
    ):
        Tiling(make_skewed_df(spark, 200), ["key"])


@pytest.mark.parametrize("right_rows", [0, 2, 150])
def test_tiled_join_matches_plain_join(spark, right_rows):
    left_df = make_skewed_df(spark, 400)
    right_df = make_skewed_df(spark, right_rows).withColumnRenamed(ID, "other")
    expected_df = left_df.join(right_df, "key").select(ID, "key", "other")
    assert_rows(join_blocks(left_df, right_df, ["key"]), collect_tuples(expected_df))
