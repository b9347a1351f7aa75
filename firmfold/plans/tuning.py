"""Jointly tune blocking rules, cutoffs, m values and threshold against clerical review labels.

Running the full pipeline for every combination would be too expensive. Whether a labelled pair is
linked depends only on its comparison levels and the blocking rules it satisfies, so one aggregation
can rank all combinations. That ranking ignores transitive links, through which one false positive
can corrupt a whole cluster. The best combinations for each blocking strategy are therefore run in
full and evaluated on their clusters.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, PAIR, RECORDS, REQUIRED_COLUMNS
from firmfold.functions.arithmetic import deterministic_uniform
from firmfold.functions.rows import create_local_dataframe
from firmfold.graph.components import connected_components
from firmfold.joins.skew import join_pair_lookup, join_lookup
from firmfold.model import HAND_SET_MODEL, Model
from firmfold.operators.blocking import blocking_condition
from firmfold.operators.cleaning import distinct_spellings
from firmfold.operators.comparison import compute_comparison_vectors
from firmfold.operators.matching import match_links_by_criterion
from firmfold.operators.sampling import DEFAULT_SEED
from firmfold.operators.training import level_proportions, random_pair_counts
from firmfold.settings import (
    COUNTRY_COMPARISON,
    DEFAULT_RULES,
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    NAME_COMPARISON,
    SUGGESTED_THRESHOLDS,
    BlockingRule,
    Comparison,
    Pattern,
    Settings,
    name_comparison,
    prefix_rule,
)
from firmfold.storage.scratch import materialize, scratch_scope

BLOCKINGS = {
    "strict": (prefix_rule(3),),
    "default": DEFAULT_RULES,
    "across_countries": (prefix_rule(2), prefix_rule(5, same_country=False)),
}
CUTOFFS = {
    "strict": name_comparison((0.96, 0.93, 0.9), (1.0, 0.95, 0.9)),
    "default": NAME_COMPARISON,
    "by_words": name_comparison((0.92, 0.88, 0.84), (0.9, 0.7, 0.6), "jaccard_tokens"),
}

# Weight of a false negative relative to a false positive when shortlisting trials: equal, and much
# lower, because false positives do more harm once they merge clusters transitively.
_RECALL_WEIGHTS = (1.0, 0.1)

_REPORT_SCHEMA = (
    "run int, blocking string, cutoffs string, m_source string, threshold double, "
    "match_rate double, largest_cluster bigint, tuning_f1 double, held_out_precision double, "
    "held_out_recall double, held_out_f1 double, chosen boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """The parameter grid to search.

    u is always estimated from random pairs. m is tried both at its initial values and as estimated
    from the confirmed matches.
    """

    blockings: Mapping[str, Sequence[BlockingRule]] = field(
        default_factory=BLOCKINGS.copy
    )
    cutoffs: Mapping[str, Comparison] = field(default_factory=CUTOFFS.copy)
    thresholds: Sequence[float] = (*SUGGESTED_THRESHOLDS, 0.99, 0.999)


@dataclass(frozen=True)
class Trial:
    """One parameter combination, with its option names and the settings and model to run it."""

    blocking: str
    cutoffs: str
    m_source: str
    threshold: float
    settings: Settings
    model: Model

    @property
    def passing(self) -> Mapping[Pattern, float]:
        return self.model.passing(self.settings.comparisons, self.threshold)


@dataclass(frozen=True)
class TuningResult:
    """The best trial and a report with one row per run, starting with the baseline."""

    best: Trial
    report: DataFrame


class _Accuracy(NamedTuple):
    precision: float
    recall: float

    @classmethod
    def of(cls, outcomes: Iterable[tuple[bool, bool, int]]) -> "_Accuracy":
        """Compute metrics from (predicted, label, pair count); a zero denominator yields 0."""
        confusion = Counter()
        for predicted, label, count in outcomes:
            confusion[bool(predicted), label] += count
        tp = confusion[True, True]
        return cls(
            *(
                tp / max(tp + confusion[error], 1)
                for error in ((True, False), (False, True))
            )
        )

    def f_score(self, recall_weight: float = 1.0) -> float:
        denominator = recall_weight * self.precision + self.recall
        return (
            (1 + recall_weight) * self.precision * self.recall / denominator
            if denominator
            else 0.0
        )


BASELINE_TRIAL = Trial(
    "default", "default", "given", DEFAULT_THRESHOLD, DEFAULT_SETTINGS, HAND_SET_MODEL
)


def tune(
    records: DataFrame,
    labelled: DataFrame,
    baseline: Trial = BASELINE_TRIAL,
    search_space: SearchSpace | None = None,
    held_out_share: float = 0.3,
) -> TuningResult:
    """Search for better settings using cleaned records and their ``labelled_pairs``.

    A fraction of the labels is held out from model selection, so the holdout metrics are unbiased.
    """
    spark = records.sparkSession
    with scratch_scope(spark):
        records = materialize(records)
        is_held_out = deterministic_uniform(DEFAULT_SEED, *PAIR) < held_out_share
        labelled = materialize(labelled.withColumn("held_out", is_held_out))
        shortlist = _shortlist_trials(
            records, labelled.filter("NOT held_out"), search_space or SearchSpace()
        )
        trials = [baseline, *shortlist]

        spellings = materialize(distinct_spellings(records))
        clusters = _cluster_trials(trials, spellings)
        cluster_metrics = _compute_cluster_metrics(clusters, spellings)
        confusion_counts = _compute_confusion_counts(
            clusters, spellings, labelled, len(trials)
        )

    def evaluate_run(run: int, held_out: bool) -> _Accuracy:
        run_counts = (
            row
            for row in confusion_counts
            if (row.run, row.held_out) == (run, held_out)
        )
        return _Accuracy.of(
            (row.together, row.verdict, row.pairs) for row in run_counts
        )

    best_run = max(
        range(len(trials)), key=lambda run: evaluate_run(run, held_out=False).f_score()
    )
    rows = []
    for run, trial in enumerate(trials):
        params = trial.blocking, trial.cutoffs, trial.m_source, trial.threshold
        tuning_metrics = evaluate_run(run, held_out=False)
        holdout_metrics = evaluate_run(run, held_out=True)
        scores = tuning_metrics.f_score(), *holdout_metrics, holdout_metrics.f_score()
        rows.append(
            (
                run,
                *params,
                *cluster_metrics.get(run, (0.0, 0)),
                *scores,
                run == best_run,
            )
        )
    return TuningResult(
        trials[best_run], create_local_dataframe(spark, rows, _REPORT_SCHEMA)
    )


def _shortlist_trials(
    records: DataFrame, labelled: DataFrame, search_space: SearchSpace
) -> list[Trial]:
    """Return the trials with the best F-scores on direct links for each blocking strategy."""
    variants = {
        name: replace(c, name=f"name_{name}")
        for name, c in search_space.cutoffs.items()
    }
    comparisons = [*variants.values(), COUNTRY_COMPARISON]
    gammas = [comparison.gamma_column for comparison in comparisons]
    blocking_flags = [
        reduce(
            or_, (blocking_condition(rule, REQUIRED_COLUMNS) for rule in rules)
        ).alias(f"in_{name}")
        for name, rules in search_space.blockings.items()
    ]
    counts = (
        compute_comparison_vectors(labelled, comparisons)
        .groupBy(*gammas, *blocking_flags, "verdict")
        .count()
        .collect()
    )

    match_counts = Counter()
    for row in counts:
        match_counts[tuple(row[gamma] for gamma in gammas)] += (
            row["count"] * row.verdict
        )
    u = level_proportions(random_pair_counts(records, comparisons), comparisons)
    m_sources = {
        "starting": {
            comparison.name: comparison.starting_m for comparison in comparisons
        },
        "reviews": level_proportions(match_counts, comparisons),
    }

    def build_trial(
        blocking: str, cutoffs: str, m_source: str, threshold: float
    ) -> Trial:
        trial_comparisons = (search_space.cutoffs[cutoffs], COUNTRY_COMPARISON)
        sources = dict(
            zip(
                (c.name for c in trial_comparisons),
                (variants[cutoffs].name, trial_comparisons[1].name),
            )
        )
        model = Model(
            m={name: m_sources[m_source][source] for name, source in sources.items()},
            u={name: u[source] for name, source in sources.items()},
        )
        settings = Settings(tuple(search_space.blockings[blocking]), trial_comparisons)
        return Trial(blocking, cutoffs, m_source, threshold, settings, model)

    def evaluate_links(trial: Trial) -> _Accuracy:
        trial_gammas = (
            variants[trial.cutoffs].gamma_column,
            COUNTRY_COMPARISON.gamma_column,
        )
        passing_patterns = trial.passing
        flag_column = f"in_{trial.blocking}"
        predictions = (
            r[flag_column] and tuple(r[g] for g in trial_gammas) in passing_patterns
            for r in counts
        )
        return _Accuracy.of(
            (predicted, r.verdict, r["count"])
            for predicted, r in zip(predictions, counts)
        )

    shortlist = []
    for blocking in search_space.blockings:
        param_grid = product(
            search_space.cutoffs,
            m_sources,
            sorted(search_space.thresholds, reverse=True),
        )
        trials = [build_trial(blocking, *params) for params in param_grid]
        trial_metrics = [evaluate_links(trial) for trial in trials]
        for weight in _RECALL_WEIGHTS:
            scores = [metrics.f_score(weight) for metrics in trial_metrics]
            if (best_trial := trials[scores.index(max(scores))]) not in shortlist:
                shortlist.append(best_trial)
    return shortlist


def _cluster_trials(trials: Sequence[Trial], spellings: DataFrame) -> DataFrame:
    """Cluster the matched spellings for each ``run``, using one pass per blocking strategy."""
    criteria_by_rules = defaultdict(dict)
    for run, trial in enumerate(trials):
        criteria_by_rules[trial.settings.blocking_rules][run] = (
            trial.settings.comparisons,
            trial.passing,
        )
    link_dfs = (
        match_links_by_criterion(spellings, *group)
        for group in criteria_by_rules.items()
    )
    links = reduce(DataFrame.unionByName, link_dfs).withColumnRenamed(
        "criterion", "run"
    )
    return connected_components(links, ["run"], already_stars=True)


def _compute_cluster_metrics(
    clusters: DataFrame, spellings: DataFrame
) -> dict[int, tuple[float, int]]:
    """Return the fraction of matched records and the largest cluster size for each run."""
    total_records = spellings.agg(F.sum(RECORDS)).scalar()
    metrics_by_run = (
        clusters.join(spellings, ID)
        .groupBy("run", CLUSTER)
        .agg(F.sum(RECORDS).alias("size"))
        .groupBy("run")
        .agg(F.sum("size").alias("matched"), F.max("size").alias("largest"))
        .select("run", F.col("matched") / total_records, "largest")
    )
    return {
        run: (match_rate, max_size)
        for run, match_rate, max_size in metrics_by_run.collect()
    }


def _compute_confusion_counts(
    clusters: DataFrame, spellings: DataFrame, labelled: DataFrame, num_runs: int
) -> list[Row]:
    """Count labelled ``pairs`` by ``run``, ``held_out``, ``verdict`` and ``together``."""
    spelling_pairs = labelled.drop(*PAIR)
    for side in "lr":
        lookup = spellings.select(
            *(F.col(c).alias(f"{c}_{side}") for c in (ID, NAME, COUNTRY))
        )
        spelling_pairs = join_lookup(
            spelling_pairs, lookup, lookup.columns[1:], keys_like=labelled
        )
    materialized = materialize(spelling_pairs.select(*PAIR, "held_out", "verdict"))
    pairs_by_run = materialized.withColumn(
        "run", F.explode(F.lit(list(range(num_runs))))
    )
    return (
        join_pair_lookup(pairs_by_run, clusters, "left", by=["run"])
        .groupBy(
            "run",
            "held_out",
            "verdict",
            F.expr(f"{CLUSTER}_l = {CLUSTER}_r AS together"),
        )
        .agg(F.count("*").alias("pairs"))
        .collect()
    )
