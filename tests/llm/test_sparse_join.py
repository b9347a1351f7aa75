import pytest

from firmfold.llm.sparse_join import FILTER_WORDS, join_sparse
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, get_query_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(("words", "is_filtered"), [(10, True), (9, False)])
def test_sparse_join_matches_regular_join_with_and_without_prefilter(
    spark, how, words, is_filtered
):
    df = spark.range(3_000).selectExpr(
        "nullif(id % 2000, 5) AS key", "id AS filter_bits"
    )
    lookup = spark.range(0, 1_500, 5).selectExpr("id AS key", "-id AS value")
    with configured(spark, {FILTER_WORDS.setting: words}):
        joined = join_sparse(df, lookup, ["key"], how, keys_like=df)
    assert ("bit_or" in get_query_plan(joined)) == is_filtered
    assert_rows(joined, collect_tuples(df.join(lookup, "key", how)))
