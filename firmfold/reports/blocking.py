"""Cost and recall reports for blocking rules. Key-only rules are counted from block sizes.

In reports that accept ``once_per``, that column is the deduplication key: rows with the same value,
such as redeliveries, count as one record. Deduplication shuffles only that column and the blocking
keys.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME, PAIR, RECORDS, REQUIRED_COLUMNS
from firmfold.conditions import get_referenced_columns
from firmfold.functions.arithmetic import pair_count, safe_divide
from firmfold.functions.rows import explode_rows
from firmfold.functions.text import prefix
from firmfold.operators.agreement import agreement_totals, count_agreements
from firmfold.operators.blocking import (
    blocking_condition,
    pairs_for_rule,
    union_rule_pairs,
    with_block_size,
)
from firmfold.operators.matching import record_pairs
from firmfold.operators.pair_tables import between
from firmfold.settings import BlockingRule
from firmfold.storage.scratch import materialize

# Blocking is considered effective if it retains less than this fraction of all pairs.
MAX_PAIR_FRACTION = 0.01


def rule_costs(
    records: DataFrame, rules: Sequence[BlockingRule], once_per: str | None = None
) -> DataFrame:
    """Count each rule's pairs, the pairs it adds to earlier rules, and the cumulative total.

    A pair satisfies several key-only rules when it agrees on all of their keys, so these counts
    are derived from block sizes by inclusion-exclusion. A rule with an edit distance limit, an
    overlap or a condition is evaluated on the distinct spellings, and its ``blocks`` is null.
    """
    record_count, counts_by_flags = _count_records(once_per), {}
    if not all(rule.keys_only for rule in rules):
        grouped = records.groupBy(*get_referenced_columns(rules, [], records.columns))
        min_id = F.min(once_per or ID).alias(ID)
        records = materialize(grouped.agg(min_id, record_count.alias(RECORDS)))
        record_count, counts_by_flags = F.sum(RECORDS), _count_pairs_by_matching_rules(
            records, rules
        )

    def build_signed_terms(
        rule_indices: Sequence[int],
    ) -> list[tuple[int, frozenset[str]]]:
        rule_keys = [rules[i].keys for i in rule_indices if rules[i].keys_only]
        subsets = (
            subset
            for n in range(len(rule_keys))
            for subset in combinations(rule_keys, n + 1)
        )
        return [
            (-((-1) ** len(subset)), frozenset().union(*subset)) for subset in subsets
        ]

    key_sets = list(
        dict.fromkeys(
            [frozenset(), *(keys for _, keys in build_signed_terms(range(len(rules))))]
        )
    )

    def get_metric(name: str, keys: Collection[str]) -> Column:
        return F.col(f"{name}{key_sets.index(frozenset(keys))}")

    def count_candidates(rule_indices: Sequence[int]) -> Column:
        non_key_pair_count = sum(
            num_pairs
            for rule_flags, num_pairs in counts_by_flags.items()
            if {rules[i].keys_only for i in rule_indices if rule_flags[i]} == {False}
        )
        key_terms = (
            sign * get_metric("pairs", keys)
            for sign, keys in build_signed_terms(rule_indices)
        )
        return sum(key_terms, F.lit(non_key_pair_count)).cast("long")

    report = explode_rows(
        {
            "match_key": i,
            "blocks": (
                get_metric("blocks", rule.keys)
                if rule.keys_only
                else F.expr("bigint(NULL)")
            ),
            "pairs": count_candidates([i]),
            "new_pairs": count_candidates(range(i + 1)) - count_candidates(range(i)),
            "total_pairs": count_candidates(range(i + 1)),
            "share": safe_divide(count_candidates([i]), get_metric("pairs", ()), 0.0),
            "total_share": safe_divide(
                count_candidates(range(i + 1)), get_metric("pairs", ()), 0.0
            ),
        }
        for i, rule in enumerate(rules)
    )
    return agreement_totals(records, key_sets, record_count).select(report)


def _count_pairs_by_matching_rules(
    spellings: DataFrame, rules: Sequence[BlockingRule]
) -> dict[tuple[bool, ...], int]:
    """Count record pairs from rules that are not key-only, grouped by all rules they satisfy."""
    pairs_by_rule = {
        rule: pairs_for_rule(spellings, rule) for rule in rules if not rule.keys_only
    }
    rule_flags = F.array(
        *(blocking_condition(rule, spellings.columns) for rule in rules)
    )
    grouped = union_rule_pairs(pairs_by_rule, spellings.columns).groupBy(rule_flags)
    return {
        tuple(flags): count
        for flags, count in grouped.agg(F.sum(record_pairs())).collect()
    }


def agreement_rates(records: DataFrame) -> DataFrame:
    """Return the exact count and share of pairs that agree on name, country, both or neither."""
    counts = count_agreements(records, (), (NAME, COUNTRY), F.count("*"))
    share = safe_divide("pairs", F.sum("pairs").over(Window.partitionBy()))
    return counts.toDF("same_name", "same_country", "pairs").withColumn("share", share)


def largest_blocks(
    records: DataFrame,
    prefix_lengths: Sequence[int],
    top: int,
    once_per: str | None = None,
) -> DataFrame:
    """Return the ``top`` largest (country, name prefix) blocks for each prefix length.

    ``match_key`` is the index of the length in ``prefix_lengths``.
    """
    block_sizes = materialize(_prefix_blocks(records, prefix_lengths, once_per))
    sort_order = [F.desc(RECORDS), COUNTRY, "prefix"]

    def get_top_blocks(match_key: int, length: int) -> DataFrame:
        blocks = block_sizes.filter(F.col("prefix_length") == length)
        total_pairs = blocks.agg(F.sum(pair_count(RECORDS))).scalar()
        return (
            blocks.orderBy(*sort_order)
            .limit(top)
            .withColumn("size_rank", F.row_number().over(Window.orderBy(*sort_order)))
            .select(
                F.lit(match_key).alias("match_key"),
                "size_rank",
                COUNTRY,
                "prefix",
                RECORDS,
                pair_count(RECORDS).cast("long").alias("pairs"),
                safe_divide(pair_count(RECORDS), total_pairs, if_none=0.0).alias(
                    "pair_share"
                ),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (get_top_blocks(*rule) for rule in enumerate(prefix_lengths)),
    )


def prefix_length_advice(records: DataFrame, max_length: int = 5) -> DataFrame:
    """Count candidate pairs by country and prefix length, flagging the shortest effective one."""
    length_stats = (
        _prefix_blocks(records, range(1, max_length + 1))
        .groupBy(COUNTRY, "prefix_length")
        .agg(
            F.sum(pair_count(RECORDS)).cast("long").alias("pairs"),
            safe_divide(F.sum(pair_count(RECORDS)), pair_count(F.sum(RECORDS))).alias(
                "share"
            ),
            F.max(RECORDS).alias("largest_block"),
        )
        .filter("share IS NOT NULL")
    )
    effective_length = F.when(
        F.col("share") < MAX_PAIR_FRACTION, F.col("prefix_length")
    )
    min_length = F.min(effective_length).over(Window.partitionBy(COUNTRY))
    return length_stats.withColumn(
        "advised", F.col("prefix_length").eqNullSafe(min_length)
    )


def _prefix_blocks(
    records: DataFrame, prefix_lengths: Sequence[int], once_per: str | None = None
) -> DataFrame:
    """Count records by country, prefix length and prefix, rolling up from the longest prefix."""
    return (
        records.groupBy(COUNTRY, prefix(NAME, max(prefix_lengths)).alias("longest"))
        .agg(_count_records(once_per).alias("count"))
        .withColumn("prefix_length", F.explode(F.lit(sorted(set(prefix_lengths)))))
        .withColumn("prefix", prefix("longest", F.col("prefix_length")))
        .groupBy(COUNTRY, "prefix_length", "prefix")
        .agg(F.sum("count").alias(RECORDS))
    )


def _count_records(once_per: str | None) -> Column:
    return F.count_distinct(once_per) if once_per else F.count("*")


def rule_recall(labelled: DataFrame, rules: Mapping[str, BlockingRule]) -> DataFrame:
    """Compute recall and the labelled matches and non-matches retained by each rule alone."""
    is_match, rows = F.col("verdict"), []
    for name, rule in rules.items():
        is_candidate = blocking_condition(rule, REQUIRED_COLUMNS)
        rows.append(
            {
                "rule_name": name,
                "matches_kept": F.count_if(is_candidate & is_match),
                "matches_lost": F.count_if(~is_candidate & is_match),
                "non_matches_kept": F.count_if(is_candidate & ~is_match),
            }
        )
    recall = safe_divide("matches_kept", F.expr("matches_kept + matches_lost"))
    return labelled.agg(explode_rows(rows)).withColumn("match_recall", recall)


def find_cross_country_names(records: DataFrame) -> DataFrame:
    """Find names used in multiple countries and count the pairs that country blocking misses."""
    return (
        records.groupBy(NAME, COUNTRY)
        .count()
        .groupBy(NAME)
        .agg(
            F.sort_array(F.collect_list(COUNTRY)).alias("countries"),
            F.sum("count").alias(RECORDS),
            F.min(F.struct(-F.col("count"), COUNTRY))[COUNTRY].alias("main_country"),
            (pair_count(F.sum("count")) - F.sum(pair_count("count"))).alias(
                "missed_pairs"
            ),
        )
        .filter(F.size("countries") > 1)
        .withColumn("missed_pairs", F.col("missed_pairs").cast("long"))
    )


def match_rate_by_country(
    records: DataFrame, edges: DataFrame, rule: BlockingRule
) -> DataFrame:
    """Count records with a candidate under ``rule`` and records with a match, per country."""
    matched_ids = (
        between(edges, records).select(F.explode(F.array(*PAIR)).alias(ID)).distinct()
    )
    has_candidate = F.col("block_size") > 1
    is_matched = F.col("is_matched").isNotNull()
    return (
        with_block_size(records, rule)
        .join(matched_ids.withColumn("is_matched", F.lit(True)), ID, "left")
        .groupBy(COUNTRY)
        .agg(
            F.count("*").alias(RECORDS),
            F.count_if(has_candidate).alias("with_candidate"),
            F.count_if(is_matched).alias("matched"),
            F.count_if(is_matched & ~has_candidate).alias("matched_without_candidate"),
        )
        .withColumn("match_rate", safe_divide("matched", RECORDS))
    )
