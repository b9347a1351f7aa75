"""Count pairs that agree on a set of keys using group sizes, without generating the pairs."""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import compress, product
from operator import and_, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.arithmetic import pair_count, total
from firmfold.functions.rows import explode_rows


def agreement_totals(
    df: DataFrame, key_sets: Sequence[Collection[str]], record_count: Column
) -> DataFrame:
    """Return one row with counts ``blocks<n>`` and ``pairs<n>`` for the n-th key set, in one scan.

    key_sets: sets of row-level SQL expressions. Null keys never match.
    record_count: an aggregate expression for the number of records a group of rows represents.
    """
    key_aliases = {
        key: f"_key{index}" for index, key in enumerate(sorted(set().union(*key_sets)))
    }

    def build_block_row(index: int, keys: Collection[str]) -> dict:
        columns = sorted(key_aliases[key] for key in keys)
        return {
            "key_set": index,
            "is_complete": reduce(and_, map(F.isnotnull, columns), F.lit(True)),
            **{
                name: F.expr(f"if({name in columns}, {name}, NULL)")
                for name in key_aliases.values()
            },
        }

    blocks = (
        df.groupBy(*(F.expr(key).alias(name) for key, name in key_aliases.items()))
        .agg(record_count.alias("size"))
        .select(
            explode_rows(
                build_block_row(index, keys) for index, keys in enumerate(key_sets)
            ),
            "size",
        )
        .filter("is_complete AND size > 0")
        .groupBy("key_set", *key_aliases.values())
        .agg(F.sum("size").alias("size"))
    )
    size_histogram = blocks.groupBy("key_set", "size").agg(F.count("*").alias("blocks"))
    aggregates = (
        total(F.expr(f"if(key_set = {index}, {metric}, 0)")).alias(f"{metric}{index}")
        for index in range(len(key_sets))
        for metric in ("blocks", "pairs")
    )
    return size_histogram.withColumn("pairs", pair_count("size") * F.col("blocks")).agg(
        *aggregates
    )


def count_agreements(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], record_count: Column
) -> DataFrame:
    """Count the ``pairs`` with equal keys by their agreement pattern (``agrees<n>``) on ``columns``.

    Returns one row per pattern. The number of pairs that agree on exactly a set of columns is
    derived by inclusion-exclusion from the counts of pairs that agree on at least those columns.
    """
    patterns = list(product((False, True), repeat=len(columns)))

    def build_pattern_row(pattern: tuple[bool, ...]) -> dict:
        terms = (
            f"{(-1) ** (sum(superset) - sum(pattern))} * pairs{index}"
            for index, superset in enumerate(patterns)
            if all(map(le, pattern, superset))
        )
        flags = {f"agrees{index}": agrees for index, agrees in enumerate(pattern)}
        return {**flags, "pairs": F.expr(f"bigint({' + '.join(terms)})")}

    key_sets = [{*keys, *compress(columns, pattern)} for pattern in patterns]
    totals = agreement_totals(df, key_sets, record_count)
    return totals.select(explode_rows(map(build_pattern_row, patterns)))
