"""End-to-end tests for the deduplication job, from the CLI to stage checkpoints."""

import csv
import json
import logging
import re
from pathlib import Path

import pytest

import firmfold
from firmfold import cli
from firmfold.columns import CLUSTER, COUNTRY, ID, NAME
from firmfold.model import HAND_SET_MODEL
from firmfold.operators.training import train
from firmfold.plans import staged
from firmfold.plans.dedupe import dedupe_table, deduplicate
from firmfold.plans.staged import StagedRun
from firmfold.queries import __main__ as query_command
from firmfold.queries import clusters as cluster_queries
from firmfold.queries import estimates, jobs, training
from firmfold.queries.inputs import cleaned_records
from firmfold.settings import DEFAULT_COMPARISONS, STRICT_SETTINGS
from firmfold.sources.documents import bundled_settings, save_model
from firmfold.sources.results import read_result_csv
from tests.support.brute_force import (
    Record,
    as_records,
    brute_force_deduplicate,
    edit_distance,
    jaro_winkler,
    name_level,
    same_country,
)
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import make_records_df


def close_names(a: Record, b: Record) -> bool:
    """Return whether ``HAND_SET_MODEL`` matches the pair under the default rules and threshold."""
    return same_country(a, b) and name_level(a.name, b.name) >= 6


def run_command(spark, base_dir: Path, rows: list[tuple], *options: str):
    with (base_dir / "in.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    path_args = ["--input", str(base_dir / "in.csv"), "--output", str(base_dir / "out")]
    return cli.run(spark, cli.parse_arguments([*path_args, *options])).result


@pytest.fixture
def hand_set_model(spark, tmp_path) -> str:
    save_model(spark, HAND_SET_MODEL, str(tmp_path / "model.json"))
    return str(tmp_path / "model.json")


def test_cli_trains_clusters_writes_output_and_logs_summary(
    spark, tmp_path, odd_records, caplog
):
    records = [
        Record(n, *values) for n, (_, *values) in enumerate(as_records(odd_records))
    ]
    rows = [(NAME, COUNTRY), *(record[1:] for record in records)]
    with caplog.at_level(logging.INFO, "firmfold"):
        result = run_command(
            spark, tmp_path, rows, "--training-sample", "0", "--threshold", "0.3"
        )

    match_patterns = train(odd_records).passing(DEFAULT_COMPARISONS, 0.3)
    expected = brute_force_deduplicate(
        records,
        lambda a, b: same_country(a, b)
        and (name_level(a.name, b.name), 1) in match_patterns,
    )
    num_clusters = len({row[0] for row in expected})
    assert num_clusters < len(records)
    assert_rows(result, expected)
    assert_rows(read_result_csv(spark, str(tmp_path / "out")), expected)
    assert f"{len(records)} records in {num_clusters} clusters" in caplog.text


def test_user_supplied_ids_link_records_and_sort_as_strings(
    spark, tmp_path, odd_records, hand_set_model
):
    id_overrides = {0: "", 1: "9", 2: "10", 3: "010"}
    records = [
        r._replace(id=id_overrides.get(r.id % 60, f"c{r.id}"))
        for r in as_records(odd_records)
    ]
    records += [Record("twin", "zz twin", "FI")] * 2
    rows = [("code", NAME, COUNTRY), *records]
    options = ["--unique-id-col", "code"]
    result = run_command(spark, tmp_path, rows, *options, "--model", hand_set_model)
    assert_rows(result, brute_force_deduplicate(records, close_names))


def test_settings_file_supports_blocking_on_extra_columns(
    spark, tmp_path, hand_set_model
):
    (tmp_path / "settings.json").write_text(
        json.dumps({"blocking_rules": ["l.city = r.city"]})
    )
    rows = [
        (NAME, COUNTRY, "city"),
        ("Ox", "US", "a"),
        ("Ox", "US", "b"),
        ("OX", "US", "a"),
    ]
    options = [
        "--settings",
        str(tmp_path / "settings.json"),
        "--output-format",
        "parquet",
    ]
    run_command(spark, tmp_path, rows, *options, "--model", hand_set_model)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(output_df.select(ID, CLUSTER), [(0, 0), (1, 1), (2, 0)])


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_rerun_requires_overwrite_flag_and_backs_up_previous_output(
    spark, tmp_path, hand_set_model, output_format
):
    rows = [(NAME, COUNTRY), ("brelvane", "US"), ("brelvane x", "US")]
    options = ["--model", hand_set_model, "--output-format", output_format]
    run_command(spark, tmp_path, rows, *options)
    first_run_files = {
        part_file.name for part_file in (tmp_path / "out").glob("part-*")
    }
    with pytest.raises(FileExistsError, match="overwrite"):
        run_command(spark, tmp_path, rows, *options)

    run_command(spark, tmp_path, rows, *options, "--overwrite", "--threshold", "0.99")
    output_df = spark.read.load(
        str(tmp_path / "out"), output_format, header=True, inferSchema=True
    )
    assert_rows(output_df.select(ID, CLUSTER), [(0, 0), (1, 1)])
    assert {
        part_file.name for part_file in tmp_path.glob("_out.replaced-*/part-*")
    } == first_run_files


def test_overwrite_rejects_directory_that_is_not_previous_output(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        dedupe_table(make_records_df(spark, []), str(tmp_path), overwrite=True)


def test_republished_company_table_is_readable_as_plain_parquet(
    spark, odd_tables, tmp_path
):
    output_path = str(tmp_path / "companies")
    first_run_rows = collect_tuples(
        cluster_queries.deduplicated_companies(spark, odd_tables, output_path)
    )
    cluster_queries.deduplicated_companies(spark, odd_tables, output_path)
    assert_rows(
        spark.read.parquet(output_path, recursiveFileLookup=True), first_run_rows
    )


@pytest.mark.parametrize(("copies", "warns"), [(49, False), (50, True)])
def test_dedupe_table_returns_summary_and_warns_on_giant_cluster(
    spark, tmp_path, caplog, copies, warns
):
    records = make_records_df(
        spark, [(n, "ox" if n else "bee", "US") for n in range(copies + 1)]
    )
    summary = dedupe_table(records, str(tmp_path / "out"), model=HAND_SET_MODEL).summary
    levels = {"name": [7, 6], "country": [1, 0]}
    assert summary == firmfold.RunSummary(0.5, levels, copies + 1, 2, copies)
    assert summary.avg_cluster_size == (copies + 1) / 2
    assert ("giant cluster" in caplog.text) == summary.has_giant_cluster == warns


def test_query_cli_runs_builtin_query_by_name(spark, odd_tables, odd_records, tmp_path):
    args = ["clean_records", odd_tables, "--output", str(tmp_path / "out")]
    query_command.run(spark, query_command.parse_arguments(args))
    assert_rows(spark.read.parquet(str(tmp_path / "out")), collect_tuples(odd_records))


@pytest.mark.usefixtures("tight_limits")
def test_large_input_strategies_match_brute_force(odd_records):
    expected = brute_force_deduplicate(as_records(odd_records), close_names)
    assert_rows(deduplicate(odd_records, model=HAND_SET_MODEL), expected)


def test_running_steps_individually_matches_brute_force(odd_records):
    matches = firmfold.predict(odd_records, HAND_SET_MODEL)
    result = firmfold.attach_representatives(
        firmfold.cluster_records(odd_records, matches)
    )
    assert_rows(result, brute_force_deduplicate(as_records(odd_records), close_names))


def test_exact_duplicates_are_not_merged_when_scored_below_threshold(odd_records):
    result = deduplicate(odd_records, threshold=1.0, model=HAND_SET_MODEL)
    assert_rows(
        result, brute_force_deduplicate(as_records(odd_records), lambda a, b: False)
    )


def test_invalid_arguments_raise_before_writing_output(spark, tmp_path):
    records = make_records_df(spark, [(1, "a", "US"), (1, "b", "US")])
    output_path = str(tmp_path / "out")
    with pytest.raises(FileExistsError):
        dedupe_table(records, str(tmp_path))
    with pytest.raises(ValueError, match="threshold"):
        dedupe_table(records, output_path, threshold=50)
    with pytest.raises(ValueError, match=NAME):
        dedupe_table(records.drop(NAME), output_path)
    with pytest.raises(ValueError, match="occurs 2 times"):
        dedupe_table(records, output_path, validate_ids=True)
    assert not any(tmp_path.iterdir())


def test_template_settings_cluster_candidates_using_trained_model(spark, sample_tables):
    records = cleaned_records(spark, sample_tables)
    settings = bundled_settings("template")
    match_patterns = train(records, settings).passing(settings.comparisons, 0.5)
    assert {(4, 1), (3, 1)} <= set(match_patterns) and (0, 1) not in match_patterns

    def is_match(a: Record, b: Record) -> bool:
        return (
            same_country(a, b)
            and (name_level(a.name, b.name, (0.85, 0.7), (0.6,)), 1) in match_patterns
            and (a.name[:2] == b.name[:2] or edit_distance(a.name, b.name) <= 3)
        )

    expected = brute_force_deduplicate(as_records(records), is_match)
    assert_rows(jobs.dedupe_from_settings_file(spark, sample_tables), expected)


def test_custom_sql_conditions_match_brute_force(spark, sample_tables):
    records = cleaned_records(spark, sample_tables)
    settings = bundled_settings("free_conditions")
    match_patterns = train(records, settings).passing(settings.comparisons, 0.5)
    assert (4, 1) in match_patterns and (0, 1) not in match_patterns

    def is_candidate(a: Record, b: Record) -> bool:
        x, y = a.name, b.name
        if x[:4] == y[:4] and a.country.replace(".", "") == b.country.replace(".", ""):
            return True
        same_middle = x[4:12] == y[4:12] and max(len(x), len(y)) >= 12
        return same_country(a, b) and (
            sorted(re.split(" +", x)) == sorted(re.split(" +", y))
            or (same_middle and edit_distance(x[:4], y[:4]) <= 2)
        )

    def get_comparison_level(x: str, y: str) -> int:
        conditions = [
            x.replace(" ", "") == y.replace(" ", ""),
            sorted(x.split(" ")) == sorted(y.split(" ")),
            (x.startswith(y) or y.startswith(x)) and min(len(x), len(y)) >= 8,
            jaro_winkler(x, y) >= 0.92,
            True,
        ]
        return 4 - conditions.index(True)

    def is_match(a: Record, b: Record) -> bool:
        return (
            is_candidate(a, b)
            and (get_comparison_level(a.name, b.name), 1) in match_patterns
        )

    expected = brute_force_deduplicate(as_records(records), is_match)
    assert_rows(jobs.dedupe_custom_conditions(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (jobs.dedupe_from_settings_file, 0),
        (jobs.dedupe_custom_conditions, 0),
        (jobs.dedupe_by_buckets, 0),
        (training.train_match_model, 10),
        (training.training_sample, 0),
        (training.training_sample_stability, 0),
        (training.estimate_u_random_pairs, 0),
        (training.review_trained_matcher, 0),
        (estimates.approx_distinct_names, 0),
        (estimates.approx_frequent_names, 0),
        (estimates.approx_similar_names, 0),
        (estimates.approx_score_quantiles, 0),
        (estimates.approx_level_volume, 8),
    ],
)
def test_queries_handle_empty_tables(spark, empty_tables, query, rows):
    assert len(query(spark, empty_tables).collect()) == rows


def fail_if_steps_run(monkeypatch, *steps: str) -> None:
    for step in steps:
        monkeypatch.setattr(
            staged, step, lambda *_, step=step: pytest.fail(f"{step} ran again")
        )


def test_interrupted_run_resumes_without_recomputing_completed_stages(
    odd_records, tmp_path, monkeypatch
):
    StagedRun(odd_records, str(tmp_path), HAND_SET_MODEL).scored_pairs()
    fail_if_steps_run(monkeypatch, "clean_records", "graded_pairs")
    resumed = StagedRun(odd_records.repartition(3), str(tmp_path), HAND_SET_MODEL)
    assert_rows(
        resumed.result(), brute_force_deduplicate(as_records(odd_records), close_names)
    )


def test_stages_are_recomputed_when_incomplete_or_input_or_settings_change(
    spark, tmp_path
):
    def count_scored_pairs(second_name: str, threshold: float) -> int:
        records = make_records_df(
            spark, [(1, "brelvane", "US"), (2, second_name, "US")]
        )
        run = StagedRun(
            records, str(tmp_path), HAND_SET_MODEL, STRICT_SETTINGS, threshold
        )
        return run.scored_pairs().count()

    assert count_scored_pairs("brelvane x", 0.5) == 1

    # Simulate an interrupted write by deleting the stage's data files and commit marker.
    for path in [
        *tmp_path.glob("scored-*/part-*"),
        *tmp_path.glob("_committed/scored-*"),
    ]:
        path.unlink()
    assert count_scored_pairs("brelvane x", 0.5) == 1
    assert count_scored_pairs("brelvane x", 0.99) == 0
    assert count_scored_pairs("breadstick", 0.5) == 0
