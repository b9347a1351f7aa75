"""Find most highly similar name pairs within a country without comparing all pairs.

Names are bucketed by MinHash band (Indyk and Motwani, 1998). Whether two names share a bucket
depends only on those names, so the method and its recall are independent of dataset size. The
candidates are a small but constant fraction of all pairs; longer bands reduce that fraction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, COUNTRY_L, ID, NAME, NAME_L, NAME_R
from firmfold.functions.similarity import jaro_winkler
from firmfold.operators.matching import graded_pairs
from firmfold.settings import BlockingRule, Comparison, Level, minhash_rule

DEFAULT_LSH_RULE = minhash_rule()


def similar_names(
    names: DataFrame,
    cutoff: float = 0.9,
    condition: Column | None = None,
    blocking_rule: BlockingRule = DEFAULT_LSH_RULE,
) -> DataFrame:
    """Find same-country name pairs with Jaro-Winkler similarity >= ``cutoff``. A few may be missed.

    names: distinct combinations of cleaned name and country.
    condition: an additional filter on ``name_l`` and ``name_r``.
    """
    comparison = Comparison(
        "name", NAME, (Level("Close", "jaro_winkler", cutoff), Level("Distant"))
    )
    pairs = graded_pairs(
        names.withColumn(ID, F.col(NAME)), [blocking_rule], [comparison], [(1,)]
    )
    pairs = pairs.select(COUNTRY_L, NAME_L, NAME_R).toDF(COUNTRY, "name_l", "name_r")
    filtered_pairs = pairs if condition is None else pairs.filter(condition)
    return filtered_pairs.withColumn("jaro_winkler", jaro_winkler("name_l", "name_r"))
