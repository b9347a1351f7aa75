"""Run blocking and comparison in one step, returning only the pair data the caller needs.

Key and overlap rules are evaluated within their tiles. Edit distance limits, and custom SQL other
than equalities and ``startswith``, fall back to a join that produces one row per pair. Both paths
return the same results.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID_L, ID_R, NAME, PROBABILITY, RECORDS
from firmfold.functions.arithmetic import pair_count
from firmfold.functions.measures import min_length_ratio
from firmfold.functions.similarity import register_sql_functions
from firmfold.joins.tile_grading import (
    Criterion,
    tile_best_matches,
    tile_counts,
    tile_links,
    tile_pairs,
)
from firmfold.joins.tiles import LengthBounds, Tiling
from firmfold.operators.agreement import count_agreements
from firmfold.operators.blocking import covering_rules, pairs_for_rule, union_rule_pairs
from firmfold.operators.comparison import (
    compute_comparison_vectors,
    extract_level_keys,
    pattern_index,
)
from firmfold.settings import (
    EXACT,
    BlockingRule,
    Comparison,
    Level,
    Pattern,
    all_patterns,
)

# Counting work is shared across the names in a tile, so larger tiles have a lower cost per pair.
_COUNTING_SCALE = 4

# Similar-length names share the most work. These bounds split blocks by length but keep every pair.
_UNBOUNDED_LENGTH_RANGE = LengthBounds(
    f"coalesce(length({NAME}), 0)", "0", "double('inf')"
)


def graded_pairs(
    rows: DataFrame,
    rules: Sequence[BlockingRule],
    comparisons: Sequence[Comparison],
    patterns: Collection[Pattern],
    others: DataFrame | None = None,
) -> DataFrame:
    """Return distinct candidate pairs matching ``patterns``, with ``_l``, ``_r`` and gamma columns."""
    output_columns = [f"{name}_{side}" for name in rows.columns for side in "lr"]
    comparisons, rows, others = _with_level_keys(comparisons, rows, others)

    def build_rule_pairs(rule: BlockingRule) -> DataFrame:
        if not _supports_tiling(rule, comparisons):
            return _compare_rule_pairs(rows, rule, comparisons, patterns, others)
        tiling = _build_tiling(rows, rule, others, [(comparisons, patterns)])
        pairs = tile_pairs(tiling, comparisons, patterns)
        return pairs.distinct() if rule.overlap else pairs

    pairs_by_rule = {rule: build_rule_pairs(rule) for rule in covering_rules(rules)}
    gammas = [comparison.gamma_column for comparison in comparisons]
    return union_rule_pairs(pairs_by_rule, rows.columns).select(
        *output_columns, *gammas
    )


def match_links(
    spellings: DataFrame,
    rules: Sequence[BlockingRule],
    comparisons: Sequence[Comparison],
    patterns: Collection[Pattern],
) -> DataFrame:
    """Return edges with the same connected components as all candidate pairs matching ``patterns``.

    A spelling that matches only its own duplicates gets a self-loop.
    """
    links = match_links_by_criterion(spellings, rules, {0: (comparisons, patterns)})
    return links.drop("criterion")


def match_links_by_criterion(
    spellings: DataFrame,
    rules: Sequence[BlockingRule],
    criteria: Mapping[int, Criterion],
) -> DataFrame:
    """Compute ``match_links`` for each ``criterion`` id in a single pass over each rule's tiles."""
    all_comparisons = [
        comparison for comparisons, _ in criteria.values() for comparison in comparisons
    ]
    all_comparisons, spellings, _ = _with_level_keys(all_comparisons, spellings)
    comparison_iter = iter(all_comparisons)
    criteria = {
        n: ([next(comparison_iter) for _ in originals], patterns)
        for n, (originals, patterns) in criteria.items()
    }

    links = []
    for rule in covering_rules(rules):
        if _supports_tiling(rule, all_comparisons):
            links.append(
                tile_links(
                    _build_tiling(spellings, rule, None, criteria.values()), criteria
                )
            )
            continue
        for criterion_id, criterion in criteria.items():
            matches = _compare_rule_pairs(spellings, rule, *criterion)
            links.append(
                matches.select(ID_L, ID_R, F.lit(criterion_id).alias("criterion"))
            )
    return reduce(DataFrame.unionByName, links)


def find_best_matches(
    rows: DataFrame,
    rules: Sequence[BlockingRule],
    comparisons: Sequence[Comparison],
    probabilities: Mapping[Pattern, float],
    others: DataFrame | None = None,
) -> DataFrame:
    """Return the most probable candidate (``_r``) per row (``_l``), breaking ties by smallest id.

    Only patterns in ``probabilities`` are considered. Rows without such a candidate are omitted.
    """
    gammas = [comparison.gamma_column for comparison in comparisons]
    comparisons, rows, others = _with_level_keys(comparisons, rows, others)

    def find_candidates(rule: BlockingRule) -> DataFrame:
        if _supports_tiling(rule, comparisons):
            tiling = _build_tiling(rows, rule, others, [(comparisons, probabilities)])
            return tile_best_matches(tiling, comparisons, probabilities)
        pairs = _compare_rule_pairs(rows, rule, comparisons, probabilities, others)
        if others is not None:
            return pairs.select(ID_L, ID_R, *gammas)
        symmetric_pairs_expr = (
            f"stack(2, {ID_L}, {ID_R}, {ID_R}, {ID_L}) AS ({ID_L}, {ID_R})"
        )
        return pairs.selectExpr(symmetric_pairs_expr, *gammas)

    probability_by_index = [
        probabilities.get(pattern, 0.0) for pattern in all_patterns(comparisons)
    ]
    sort_key = F.struct(
        (-F.col(PROBABILITY)).alias("_order"), ID_R, *gammas, PROBABILITY
    )
    return (
        reduce(DataFrame.unionByName, map(find_candidates, covering_rules(rules)))
        .withColumn(
            PROBABILITY, F.lit(probability_by_index)[pattern_index(comparisons)]
        )
        .groupBy(ID_L)
        .agg(F.min(sort_key).alias("best"))
        .select(ID_L, "best.*")
        .drop("_order")
    )


def count_patterns(
    spellings: DataFrame, rule: BlockingRule, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Count the record ``pairs`` generated by the blocking rule for each combination of gammas.

    If all comparisons are equality checks, the counts can be derived from group sizes alone.
    """
    gammas = [comparison.gamma_column for comparison in comparisons]
    comparisons, spellings, _ = _with_level_keys(comparisons, spellings)
    if rule.keys_only and all(comparison.is_equality for comparison in comparisons):
        columns = [
            comparison.levels[0].column or comparison.column
            for comparison in comparisons
        ]
        counts = count_agreements(spellings, rule.keys, columns, F.sum(RECORDS)).filter(
            "pairs > 0"
        )
        return counts.selectExpr(
            *(f"int(agrees{n}) AS {g}" for n, g in enumerate(gammas)), "pairs"
        )
    if _supports_tiling(rule, comparisons) and not rule.overlap:
        length_bounds = _UNBOUNDED_LENGTH_RANGE if NAME in spellings.columns else None
        tiling = Tiling(
            spellings, rule.keys, reach=length_bounds, scale=_COUNTING_SCALE
        )
        counts = tile_counts(tiling, comparisons)
    else:
        compared_pairs = compute_comparison_vectors(
            pairs_for_rule(spellings, rule), comparisons
        )
        counts = compared_pairs.withColumn("pairs", record_pairs())
    return counts.groupBy(*gammas).agg(F.sum("pairs").alias("pairs"))


def record_pairs() -> Column:
    """Return the number of record pairs represented by a spelling pair, including a self-pair."""
    left = F.col(f"{RECORDS}_l")
    right = F.col(f"{RECORDS}_r")
    return F.when(F.col(ID_L) == F.col(ID_R), pair_count(left).cast("long")).otherwise(
        left * right
    )


def count_patterns_by_rule(
    spellings: DataFrame,
    rules: Sequence[BlockingRule],
    comparisons: Sequence[Comparison],
) -> DataFrame:
    """Run ``count_patterns`` for several key-only rules, grouping the counts by ``match_key``.

    Each rule's keys are added as an exact comparison, so the pattern shows which rules match.
    """
    if not all(rule.keys_only for rule in rules):
        raise ValueError("Counting by rule needs rules that consist of keys only")
    block_levels = (Level("Admitted", EXACT), Level("Not admitted"))
    block_comparisons = [
        Comparison(f"rule{n}", f"_block{n}", block_levels) for n in range(len(rules))
    ]
    for rule, comparison in zip(rules, block_comparisons):
        keys_not_null = " AND ".join(f"({key}) IS NOT NULL" for key in rule.keys)
        block_key_expr = (
            f"if({keys_not_null}, to_json(struct({', '.join(rule.keys)})), NULL)"
        )
        spellings = spellings.withColumn(comparison.column, F.expr(block_key_expr))

    matches_rule = {
        rule: F.col(c.gamma_column) == 1 for rule, c in zip(rules, block_comparisons)
    }
    required_rules = covering_rules(rules)
    disjoint_counts = [
        reduce(
            DataFrame.where,
            (~matches_rule[previous_rule] for previous_rule in required_rules[:index]),
            count_patterns(spellings, rule, [*comparisons, *block_comparisons]),
        )
        for index, rule in enumerate(required_rules)
    ]
    first_rule = F.coalesce(
        *(F.when(matches_rule[rule], n) for n, rule in enumerate(rules))
    )
    return (
        reduce(DataFrame.unionByName, disjoint_counts)
        .groupBy(first_rule.alias("match_key"), *(c.gamma_column for c in comparisons))
        .agg(F.sum("pairs").alias("pairs"))
    )


def _supports_tiling(rule: BlockingRule, comparisons: Sequence[Comparison]) -> bool:
    levels = (level for comparison in comparisons for level in comparison.levels)
    return rule.max_edits is None and not any(
        item.condition for item in (rule, *levels)
    )


def _with_level_keys(
    comparisons: Sequence[Comparison], rows: DataFrame, others: DataFrame | None = None
) -> tuple[list[Comparison], DataFrame, DataFrame | None]:
    """Rewrite the comparisons with ``extract_level_keys`` and add the key columns to both tables."""
    comparisons, keys = extract_level_keys(comparisons)
    if keys:
        register_sql_functions(rows.sparkSession, *keys.values())
        key_columns = {name: F.expr(key) for name, key in keys.items()}
        rows = rows.withColumns(key_columns)
        others = None if others is None else others.withColumns(key_columns)
    return comparisons, rows, others


def _build_tiling(
    rows: DataFrame,
    rule: BlockingRule,
    others: DataFrame | None = None,
    criteria: Collection[Criterion] = (),
) -> Tiling:
    """Build the rule's tiling, pruning tiles whose name lengths cannot satisfy any criterion."""
    register_sql_functions(rows.sparkSession, rule.overlap)
    ratio = min((_min_length_ratio(*criterion) for criterion in criteria), default=0)
    length = f"length({NAME})"
    length_bounds = (
        LengthBounds(length, f"{length} * {ratio}D", f"{length} / {ratio}D")
        if ratio
        else None
    )
    return Tiling(rows, rule.join_keys, others, length_bounds)


def _min_length_ratio(
    comparisons: Sequence[Comparison], patterns: Collection[Pattern]
) -> float:
    """Return the minimum name length ratio at which a pair can match one of the patterns."""

    def get_required_ratio(comparison: Comparison, gamma: int) -> float:
        level = comparison.levels[-1 - gamma]
        if (level.column or comparison.column) != NAME:
            return 0
        return {EXACT: 1, "jaro_winkler": min_length_ratio(level.cutoff)}.get(
            level.measure, 0
        )

    return min(
        (max(map(get_required_ratio, comparisons, pattern)) for pattern in patterns),
        default=0,
    )


def _compare_rule_pairs(
    rows: DataFrame,
    rule: BlockingRule,
    comparisons: Sequence[Comparison],
    patterns: Collection[Pattern],
    others: DataFrame | None = None,
) -> DataFrame:
    pattern_indices = [
        n for n, pattern in enumerate(all_patterns(comparisons)) if pattern in patterns
    ]
    compared_pairs = compute_comparison_vectors(
        pairs_for_rule(rows, rule, others), comparisons
    )
    return compared_pairs.filter(pattern_index(comparisons).isin(pattern_indices))
