"""Compute comparison vectors for a DataFrame of record pairs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.conditions import extract_prefix_key, make_symmetric, extract_join_keys
from firmfold.functions.similarity import SIMILARITIES, register_sql_functions
from firmfold.settings import CONTINUES, EXACT, Comparison, Level


def compute_comparison_vectors(
    pairs: DataFrame, comparisons: Sequence[Comparison], keep_similarities: bool = False
) -> DataFrame:
    """Add ``gamma_<comparison>``: the gamma of the first matching level, or 0 for the catch-all.

    Each similarity is computed once, however many levels use it. With ``keep_similarities`` it
    stays in the result as ``<measure>_<column>``.
    """
    levels = [
        (level.column or c.column, level) for c in comparisons for level in c.levels
    ]
    register_sql_functions(
        pairs.sparkSession, *(level.condition for _, level in levels)
    )
    similarities = {
        f"{measure}_{column}": SIMILARITIES[measure](f"{column}_l", f"{column}_r")
        for measure, column in dict.fromkeys(
            (level.measure, column) for column, level in levels
        )
        if measure in SIMILARITIES
    }
    gammas = {comparison.gamma_column: _gamma(comparison) for comparison in comparisons}
    vectors = pairs.withColumns(similarities).withColumns(gammas)
    return vectors if keep_similarities else vectors.drop(*similarities)


def extract_level_keys(
    comparisons: Sequence[Comparison],
) -> tuple[list[Comparison], dict[str, str]]:
    """Rewrite each ``f(left) = f(right)`` level as an exact match on a derived column holding ``f``.

    Returns the rewritten comparisons and the SQL for the derived columns, to be computed once per
    row rather than twice per pair. Keys are serialised to JSON so that keys of any type, including
    composite keys, can be compared as strings. A ``startswith(left, right)`` level is likewise
    rewritten as a prefix match on a derived column.
    """
    key_exprs: dict[str, str] = {}

    def rewrite_level(level: Level) -> Level:
        column = f"_level{len(key_exprs)}"
        if join_keys := extract_join_keys(level.condition or ""):
            json_exprs = (
                f"nullif(to_json(array({key})), '[null]')" for key in join_keys
            )
            measure, key_exprs[column] = EXACT, f"concat({', '.join(json_exprs)})"
        elif prefix_key := extract_prefix_key(level.condition or ""):
            measure, key_exprs[column] = CONTINUES, f"string({prefix_key})"
        else:
            return level
        return replace(level, measure=measure, condition=None, column=column)

    return [
        replace(c, levels=tuple(map(rewrite_level, c.levels))) for c in comparisons
    ], key_exprs


def level_label(comparison: Comparison) -> Column:
    """Return the level label for a pair's gamma value."""
    return F.lit(comparison.labels)[F.col(comparison.gamma_column)]


def pattern_index(comparisons: Sequence[Comparison]) -> Column:
    """Return the index of a pair's comparison vector in the ascending list of all patterns."""
    index = F.lit(0)
    for comparison in comparisons:
        index = index * len(comparison.levels) + F.col(comparison.gamma_column)
    return index


def _gamma(comparison: Comparison) -> Column:
    branches = []
    for gamma, level in comparison.numbered_levels:
        column = level.column or comparison.column
        if level.condition:
            predicate = make_symmetric(level.condition)
        elif level.measure == EXACT:
            predicate = f"`{column}_l` = `{column}_r`"
        elif level.measure == CONTINUES:
            predicate = make_symmetric(f"startswith(`{column}_l`, `{column}_r`)")
        else:
            predicate = f"`{level.measure}_{column}` >= {float(level.cutoff)}D"
        branches.append(f"WHEN {predicate} THEN {gamma}")
    return F.expr(f"CASE {' '.join(branches)} ELSE 0 END")
