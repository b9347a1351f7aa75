"""Train the match model without labels: u from random pairs, m by expectation-maximisation (EM).

Spark compares and counts the pairs. Pairs with the same levels are interchangeable, so the EM
iterations need only one count per pattern: 16 counts with the default comparisons.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID, RECORDS
from firmfold.conditions import get_referenced_columns
from firmfold.functions.arithmetic import deterministic_uniform
from firmfold.model import Model
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.matching import count_patterns
from firmfold.operators.numbering import number_rows
from firmfold.operators.sampling import (
    DEFAULT_SEED,
    oversampling_fraction,
    exact_sample,
)
from firmfold.operators.scoring import matching_columns
from firmfold.settings import (
    COUNTRY_RULE,
    DEFAULT_SETTINGS,
    BlockingRule,
    Comparison,
    Pattern,
    Settings,
)
from firmfold.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_RANDOM_PAIRS = 1_000_000

_GROUP = "_group"
_DRAW = "_draw"
_PLACE = "_place"

PatternCounts = Mapping[Pattern, int]


@dataclass(frozen=True)
class Iteration:
    """The estimates after one iteration of expectation-maximisation."""

    number: int
    m: Mapping[str, Sequence[float]]
    match_share: float
    converged: bool


def collect_counts(
    counts: DataFrame, comparisons: Sequence[Comparison]
) -> PatternCounts:
    """Collect the ``pairs`` count per pattern to the driver. The settings alone bound its size."""
    gammas = [comparison.gamma_column for comparison in comparisons]
    return {
        tuple(row[:-1]): row[-1]
        for row in sorted(counts.select(*gammas, "pairs").collect())
    }


def level_totals(
    values_by_pattern: Mapping[Pattern, float], comparisons: Sequence[Comparison]
) -> dict[str, list]:
    """Aggregate per-pattern values into per-level totals for each comparison."""
    totals = {
        comparison.name: [0] * len(comparison.levels) for comparison in comparisons
    }
    for pattern, value in values_by_pattern.items():
        for comparison, gamma in zip(comparisons, pattern):
            totals[comparison.name][gamma] += value
    return totals


def level_proportions(
    counts: PatternCounts, comparisons: Sequence[Comparison]
) -> dict[str, list]:
    """Return the proportion of pairs per level. Unobserved levels get a 0.5 pseudocount to avoid 0."""
    total_pairs = max(sum(counts.values()), 1)
    totals = level_totals(counts, comparisons)
    return {
        name: [(count or 0.5) / total_pairs for count in totals[name]]
        for name in totals
    }


def blocked_pair_counts(
    records: DataFrame, rule: BlockingRule, comparisons: Sequence[Comparison]
) -> PatternCounts:
    """Count the patterns of all record pairs generated by the blocking rule.

    records: cleaned records, or their materialized ``distinct_spellings``.
    """
    with scratch_scope(records.sparkSession):
        if RECORDS not in records.columns:
            columns = get_referenced_columns([rule], comparisons, records.columns)
            records = materialize(distinct_spellings(records, columns))
        return collect_counts(count_patterns(records, rule, comparisons), comparisons)


def random_pair_counts(
    records: DataFrame,
    comparisons: Sequence[Comparison],
    max_pairs: int = DEFAULT_RANDOM_PAIRS,
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> PatternCounts:
    """Count the patterns of close to ``max_pairs`` random pairs, or of all pairs if within that limit.

    Sampled records are split into equal-sized groups and paired within each group. Every pair is
    equally likely. Groups are as small as the population allows, which maximises the number of
    records sampled, so a few duplicates of one name cannot skew the estimate.

    population: the record count, if known.
    """
    population = records.count() if population is None else population
    sample_size, group_size = random_pair_layout(population, max_pairs)
    if sample_size < 2:
        return {}
    sampled_records = (
        records.select(ID, *get_referenced_columns([], comparisons, records.columns))
        .withColumn(_DRAW, deterministic_uniform(seed + 1, ID))
        .filter(F.col(_DRAW) < oversampling_fraction(sample_size, population))
    )
    with scratch_scope(records.sparkSession):
        grouped_records = (
            number_rows(sampled_records, [_DRAW, ID], _PLACE)
            .filter(F.col(_PLACE) < sample_size)
            .withColumns(
                {_GROUP: F.expr(f"{_PLACE} div {group_size}"), RECORDS: F.expr("1L")}
            )
            .drop(_DRAW, _PLACE)
        )
        counts = count_patterns(grouped_records, BlockingRule((_GROUP,)), comparisons)
        return collect_counts(counts, comparisons)


def random_pair_layout(population: int, max_pairs: int) -> tuple[int, int]:
    """Return the sample size and the smallest group size that yields about ``max_pairs`` pairs."""
    if max_pairs < 1:
        raise ValueError(f"At least one random pair is needed, not {max_pairs}")
    for group_size in range(2, population + 1):
        num_groups, remaining_pairs = divmod(max_pairs, math.comb(group_size, 2))
        last_group_size = (
            (1 + math.isqrt(1 + 8 * remaining_pairs)) // 2 if remaining_pairs else 0
        )
        if (sample_size := num_groups * group_size + last_group_size) <= population:
            return sample_size, group_size
        if not num_groups:
            break
    return population, max(population, 1)


def expectation_maximisation(
    counts: PatternCounts,
    comparisons: Sequence[Comparison],
    initial_model: Model,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Iteration]:
    """Fit m and the match rate to pattern counts with u fixed, and return the iteration history.

    Stops once every parameter changes by less than ``settings.em_convergence``, or after
    ``settings.max_iterations``. Returns an empty list if there are no pairs.
    """
    names = [comparison.name for comparison in comparisons]
    m, match_rate, history = initial_model.m, initial_model.prior, []
    while counts and len(history) < settings.max_iterations:
        expected_matches = {}
        for pattern, count in counts.items():
            p_match = match_rate * math.prod(
                m[name][g] for name, g in zip(names, pattern)
            )
            p_non_match = (1 - match_rate) * math.prod(
                initial_model.u[name][g] for name, g in zip(names, pattern)
            )
            expected_matches[pattern] = (
                count * (p_match / (p_match + p_non_match)) if p_match else 0
            )
        total_matches = sum(expected_matches.values())
        if not total_matches:
            break
        matches_by_level = level_totals(expected_matches, comparisons)
        new_m = {
            name: tuple(matches / total_matches for matches in matches_by_level[name])
            for name in names
        }
        new_match_rate = total_matches / sum(counts.values())
        deltas = [
            abs(new - old) for name in names for new, old in zip(new_m[name], m[name])
        ]
        converged = (
            max(*deltas, abs(new_match_rate - match_rate)) < settings.em_convergence
        )
        m, match_rate = new_m, new_match_rate
        history.append(Iteration(len(history) + 1, m, match_rate, converged))
        if converged:
            break
    return history


def train(
    records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sample_size: int | None = None,
    sessions: Sequence[BlockingRule] = (COUNTRY_RULE,),
    max_random_pairs: int = DEFAULT_RANDOM_PAIRS,
    seed: int = DEFAULT_SEED,
    spellings: DataFrame | None = None,
) -> Model:
    """Train a model on cleaned records.

    sample_size: the number of records used to estimate m; 0 means all. Defaults to the configured
        value, or all if unset. Every pair a session's rule generates from those records is counted.
    sessions: the blocking rule for each ``estimate_m`` session. If empty, m keeps its initial values.
    spellings: the records' materialized ``distinct_spellings``, if already available.
    """
    sample_size = settings.training_sample if sample_size is None else sample_size
    records = records.select(ID, *matching_columns(records, settings))
    population = records.count()
    model = estimate_u(records, settings, max_random_pairs, seed, population)
    with scratch_scope(records.sparkSession):
        if sample_size and sample_size < population:
            records = exact_sample(
                records, sample_size, seed=seed, rough_count=population
            )
        elif spellings is not None:
            records = spellings
        for rule in sessions:
            model = estimate_m(records, model, settings, rule)
    return model


def estimate_u(
    records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    max_pairs: int = DEFAULT_RANDOM_PAIRS,
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> Model:
    """Return a model with u estimated from random pairs and the configured initial m and prior."""
    comparisons = settings.comparisons
    counts = random_pair_counts(records, comparisons, max_pairs, seed, population)
    m = {comparison.name: comparison.starting_m for comparison in comparisons}
    return Model(m, level_proportions(counts, comparisons), settings.prior)


def estimate_m(
    records: DataFrame,
    model: Model,
    settings: Settings = DEFAULT_SETTINGS,
    rule: BlockingRule = COUNTRY_RULE,
) -> Model:
    """Run one EM session on the pairs generated by the blocking rule and return the updated model.

    Those pairs agree on the blocking columns by construction, so comparisons on them keep their m.
    """
    blocking_columns = get_referenced_columns([rule], [], records.columns)
    if not (
        trainable_comparisons := [
            c for c in settings.comparisons if c.column not in blocking_columns
        ]
    ):
        return model
    counts = blocked_pair_counts(records, rule, trainable_comparisons)
    if not (
        iterations := expectation_maximisation(
            counts, trainable_comparisons, model, settings
        )
    ):
        return model
    last = iterations[-1]
    outcome = "converged" if last.converged else "stopped without converging"
    log.info(
        "Training of %s %s after %d iterations", ", ".join(last.m), outcome, last.number
    )
    return replace(model, m={**model.m, **last.m})
