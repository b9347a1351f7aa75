import pytest
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, ID
from firmfold.plans.dedupe import deduplicate
from firmfold.plans.tuning import tune
from firmfold.queries.inputs import cleaned_records, reviewed_pairs
from firmfold.queries.jobs import tune_linkage_settings
from tests.support.results import collect_tuples


def test_tuned_settings_improve_held_out_f1_over_baseline(spark, sample_tables):
    runs = tune_linkage_settings(spark, sample_tables).orderBy("run").collect()
    (best_run,) = [run for run in runs if run.chosen]
    assert best_run.tuning_f1 == max(run.tuning_f1 for run in runs)
    assert best_run.held_out_f1 > runs[0].held_out_f1


def test_reported_metrics_match_deduplication_with_tuned_settings(spark, sample_tables):
    records = cleaned_records(spark, sample_tables)
    labelled = reviewed_pairs(spark, sample_tables)
    tuning = tune(records, labelled, held_out_share=0.0)
    best = tuning.best
    reported = tuning.report.filter("chosen").first()

    result = deduplicate(records, best.settings, best.threshold, best.model)
    sizes = [
        size for _, size in collect_tuples(result.groupBy(CLUSTER).agg(F.count("*")))
    ]
    assert reported.largest_cluster == max(sizes)
    assert reported.match_rate == pytest.approx(1 - sizes.count(1) / sum(sizes))

    clusters = dict(collect_tuples(result.select(ID, CLUSTER)))
    outcomes = [
        (clusters[a] == clusters[b], label)
        for a, b, label, *_ in collect_tuples(labelled)
    ]
    f1 = 2 * outcomes.count((True, True)) / sum(map(sum, outcomes))
    assert reported.tuning_f1 == pytest.approx(f1)


def test_tuning_keeps_baseline_settings_without_labels(spark, empty_tables):
    assert tune_linkage_settings(spark, empty_tables).filter("chosen").first().run == 0
