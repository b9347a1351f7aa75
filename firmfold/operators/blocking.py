"""Generate candidate pairs from ordered blocking rules.

Input rows may be records or spellings (deduplicated records). A spelling's ``records`` column
holds the number of records it represents; if that is more than one, it also pairs with itself.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID_L, ID_R
from firmfold.conditions import make_symmetric, add_column_suffix
from firmfold.functions.similarity import register_sql_functions
from firmfold.joins.edit_distance import pairs_within_edits, within_edit_distance
from firmfold.joins.skew import join_lookup
from firmfold.joins.tiles import Tiling, all_pairs
from firmfold.settings import BlockingRule


def candidate_pairs(df: DataFrame, rules: Sequence[BlockingRule]) -> DataFrame:
    """Return the distinct pairs matching any rule, with the first such rule's index as ``match_key``."""
    pairs_by_rule = {rule: pairs_for_rule(df, rule) for rule in covering_rules(rules)}
    return union_rule_pairs(pairs_by_rule, df.columns).select(
        "*", match_key(rules, df.columns)
    )


def pairs_for_rule(
    df: DataFrame, rule: BlockingRule, other_df: DataFrame | None = None
) -> DataFrame:
    """Return the pairs that match one rule, with every column suffixed ``_l`` and ``_r``.

    Without ``other_df``, each unordered pair appears once, with the smaller id on the left.
    Otherwise ``df`` is on the left and ``other_df``, which must have the same columns, on the right.
    """
    register_sql_functions(df.sparkSession, rule.overlap, rule.condition)
    if rule.max_edits is None:
        pairs = all_pairs(Tiling(df, rule.join_keys, other_df))
    else:
        pairs = pairs_within_edits(df, rule.join_keys, rule.max_edits, other_df)
    if rule.condition:
        pairs = pairs.filter(make_symmetric(rule.condition))

    is_ordered = f"{ID_L} <= {ID_R}" if other_df is None else "true"
    pairs = pairs.selectExpr(
        *(
            f"if({is_ordered}, `{name}_{side}`, `{name}_{other_side}`) AS `{name}_{side}`"
            for name in df.columns
            for side, other_side in ("lr", "rl")
        )
    )
    return pairs.distinct() if rule.overlap else pairs


def blocking_condition(rule: BlockingRule, columns: Collection[str]) -> Column:
    """Build the rule's predicate for pairs whose record ``columns`` are suffixed ``_l`` and ``_r``."""

    def build_operands(expression: str) -> list[str]:
        return [
            f"({add_column_suffix(expression, columns, suffix)})"
            for suffix in ("_l", "_r")
        ]

    predicates = [" = ".join(build_operands(key)) for key in rule.keys]
    if rule.overlap:
        predicates.append(f"arrays_overlap({', '.join(build_operands(rule.overlap))})")
    if rule.max_edits is not None:
        predicates.append(within_edit_distance(rule.max_edits))
    if rule.condition:
        predicates.append(make_symmetric(rule.condition))
    return F.expr(f"coalesce({' AND '.join(predicates)}, false)")


def match_key(rules: Sequence[BlockingRule], columns: Collection[str]) -> Column:
    """Return the index of the first rule that a pair matches, assuming it matches at least one."""
    branches = [
        F.when(blocking_condition(rule, columns), index)
        for index, rule in enumerate(rules[:-1])
    ]
    return F.coalesce(*branches, F.lit(len(rules) - 1)).alias("match_key")


def covering_rules(rules: Sequence[BlockingRule]) -> list[BlockingRule]:
    """Return the rules that need their own join because no other rule covers all their pairs."""
    required: list[BlockingRule] = []
    for rule in rules:
        if not any(earlier.covers(rule) for earlier in required):
            required = [earlier for earlier in required if not rule.covers(earlier)] + [
                rule
            ]
    return required


def union_rule_pairs(
    pairs_by_rule: dict[BlockingRule, DataFrame], columns: Collection[str]
) -> DataFrame:
    """Union the pairs from several rules, deduplicating with a filter to avoid a shuffle."""
    rules = list(pairs_by_rule)
    new_pairs = [
        reduce(
            DataFrame.where,
            (~blocking_condition(earlier, columns) for earlier in rules[:index]),
            pairs,
        )
        for index, pairs in enumerate(pairs_by_rule.values())
    ]
    return reduce(DataFrame.unionByName, new_pairs)


def block_hash(rule: BlockingRule) -> Column:
    """Hash the blocking keys, so any two records that the rule could pair get the same value."""
    return F.expr(f"xxhash64({', '.join(rule.keys) or 0})")


def filter_to_shared_blocks(
    df: DataFrame, batch: DataFrame, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return the rows of ``df`` that share a rule's blocking keys with ``batch``, once per such rule.

    When linking a small batch to a large table, this avoids shuffling most of the table.
    """

    def filter_by_rule(rule: BlockingRule) -> DataFrame:
        block_key = block_hash(rule).alias("_block")
        batch_blocks = batch.select(block_key).distinct()
        return join_lookup(
            df.select("*", block_key), batch_blocks, ["_block"], "left_semi"
        )

    return reduce(
        DataFrame.unionByName, map(filter_by_rule, covering_rules(rules))
    ).drop("_block")


def with_block_size(records: DataFrame, rule: BlockingRule) -> DataFrame:
    """Add ``block_size``: the number of records with the same blocking keys, including this one."""
    block_keys = {f"_key{index}": F.expr(key) for index, key in enumerate(rule.keys)}
    keyed = records.withColumns(block_keys)
    sizes = keyed.groupBy(*block_keys).agg(F.count("*").alias("block_size"))
    return (
        join_lookup(keyed, sizes, block_keys, "left")
        .drop(*block_keys)
        .fillna(1, ["block_size"])
    )
