"""End-to-end pipeline: clean, train, match, cluster, select representatives, write and report."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmfold.columns import ID
from firmfold.model import Model
from firmfold.operators.cleaning import (
    clean_records,
    distinct_spellings,
    require_unique_ids,
)
from firmfold.operators.clustering import (
    label_records,
    match_and_cluster_spellings,
    merge_clusters_by_source_id,
    spread_over_records,
)
from firmfold.operators.representatives import attach_representatives
from firmfold.operators.scoring import matching_columns
from firmfold.operators.training import train
from firmfold.plans.summary import RunSummary, summarise_run
from firmfold.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    DEFAULT_TRAINING_SAMPLE,
    Settings,
    validate_threshold,
)
from firmfold.sources.csv_delivery import OWN_ID, load_csv_records
from firmfold.sources.csv_lines import FILE, LINE, read_csv_lines
from firmfold.sources.results import write_result_csv
from firmfold.storage.outputs import require_writable, write_output
from firmfold.storage.scratch import Materializer, materialize, scratch_scope

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("csv", "parquet")
_MAX_REJECTED_FILES_LISTED = 20


class Run(NamedTuple):
    """The output rows and summary statistics of a job."""

    result: DataFrame
    summary: RunSummary


def deduplicate(
    records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = DEFAULT_THRESHOLD,
    model: Model | None = None,
    training_sample: int | None = None,
    source_id_column: str | None = None,
) -> DataFrame:
    """Cluster cleaned records with unique ids and attach each cluster's representative.

    model: trained on the records if not provided.
    training_sample: passed to ``train`` as ``sample_size``; by default no sample is drawn.
    source_id_column: a non-null column that replaces ``unique_id`` in the result. It may contain
        duplicates, and records with the same value are treated as linked.
    """
    validate_threshold(threshold)
    columns = matching_columns(records, settings)
    materialized = materialize(
        records.select(*dict.fromkeys([ID, *columns, source_id_column or ID]))
    )
    return _deduplicate_materialized(
        materialized, settings, threshold, model, training_sample, source_id_column
    )[0]


def _deduplicate_materialized(
    records: DataFrame,
    settings: Settings,
    threshold: float,
    model: Model | None,
    training_sample: int | None,
    source_id_column: str | None = None,
) -> tuple[DataFrame, Model]:
    """Deduplicate already materialized records and return the result and the model used."""
    spellings = materialize(
        distinct_spellings(records, matching_columns(records, settings))
    )
    model = model or train(records, settings, training_sample, spellings=spellings)
    clustered = match_and_cluster_spellings(spellings, model, settings, threshold)
    if source_id_column is None:
        return spread_over_records(records, clustered), model
    members = merge_clusters_by_source_id(
        materialize(label_records(records, clustered)), source_id_column
    )
    members = materialize(
        members.withColumnRenamed(ID, "number").withColumnRenamed(source_id_column, ID)
    )
    return attach_representatives(members, tie_breakers=["number"]), model


def dedupe_table(
    raw: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    training_sample: int | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    model: Model | None = None,
    output_format: str = "csv",
    overwrite: bool = False,
    validate_ids: bool = False,
) -> Run:
    """Deduplicate raw rows that have a ``unique_id``, write the result and return it.

    output: a new directory or, with ``overwrite``, the directory of a previous result.
    training_sample: see ``deduplicate``.
    validate_ids: fail on duplicate ids, at the cost of an extra shuffle.
    """
    _validate_arguments(raw.sparkSession, threshold, output, output_format, overwrite)
    records = clean_records(raw, keep=matching_columns(raw, settings))
    if validate_ids:
        require_unique_ids(records)
    with scratch_scope(raw.sparkSession) as materialize_result:
        materialized = materialize(records)
        result, model = _deduplicate_materialized(
            materialized, settings, threshold, model, training_sample
        )
        result = _write_result(
            result, output, output_format, overwrite, materialize_result
        )
    return _report_run(result, summarise_run(result, model, settings, threshold))


def dedupe_csv(
    spark: SparkSession,
    input_path: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    training_sample: int | None = None,
    id_column: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    model: Model | None = None,
    output_format: str = "csv",
    overwrite: bool = False,
    rejects: str | None = None,
    header_on_first_line: bool = False,
    strict: bool = False,
) -> Run:
    """Deduplicate the CSV files at ``input_path``, write the result and return it.

    output: a new directory or, with ``overwrite``, the directory of a previous result.
    training_sample: the number of records to train on, or 0 for all. Defaults to the value in the
        settings, falling back to 100,000.
    id_column: the column whose string value becomes ``unique_id``; by default records are numbered.
    rejects: see ``load_csv``; defaults to ``<output>_rejects``.
    """
    _validate_arguments(spark, threshold, output, output_format, overwrite)
    if training_sample is None and settings.training_sample is None:
        training_sample = DEFAULT_TRAINING_SAMPLE
    rejects = rejects or f"{output.rstrip('/')}_rejects"
    source_id_column = OWN_ID if id_column else None
    with scratch_scope(spark) as materialize_result:
        records = load_csv(
            spark,
            input_path,
            rejects,
            id_column,
            settings,
            header_on_first_line,
            strict,
        )
        result, model = _deduplicate_materialized(
            records.drop(FILE, LINE),
            settings,
            threshold,
            model,
            training_sample,
            source_id_column,
        )
        result = _write_result(
            result, output, output_format, overwrite, materialize_result
        )
    return _report_run(result, summarise_run(result, model, settings, threshold))


def load_csv(
    spark: SparkSession,
    path: str,
    rejects: str,
    id_column: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    header_on_first_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load and clean the CSV records at ``path``, with the columns that the settings use.

    Files missing a required column are rejected, and malformed records are quarantined. Both are
    appended as JSON under ``rejects``. Raises ``ValueError`` if every file is rejected or, with
    ``strict``, if any file is rejected or any record is malformed.

    header_on_first_line: reject a file that starts with a blank line instead of skipping the line.
    """
    loaded = load_csv_records(
        read_csv_lines(spark, path, header_on_first_line), id_column, settings
    )
    file_errors = [
        f"{row[FILE]} lacks required columns: {', '.join(row.missing_columns)}"
        for row in loaded.refused.orderBy(FILE).take(_MAX_REJECTED_FILES_LISTED)
    ]
    errors = list(file_errors)
    if file_errors:
        loaded.refused.write.json(f"{rejects}/refused_files", mode="append")
    if loaded.malformed_count:
        loaded.malformed.write.json(f"{rejects}/malformed_records", mode="append")
        errors.append(
            f"{loaded.malformed_count} malformed records are set aside in {rejects}"
        )
    for error in errors:
        log.warning(error)
    if errors and (strict or not loaded.record_count and loaded.accepted.isEmpty()):
        raise ValueError("; ".join(errors))
    log.info("%d records are left after cleaning", loaded.record_count)
    return loaded.records


def _validate_arguments(
    spark: SparkSession,
    threshold: float,
    output: str,
    output_format: str,
    overwrite: bool,
) -> None:
    validate_threshold(threshold)
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"The output format must be one of {OUTPUT_FORMATS}: {output_format!r}"
        )
    require_writable(spark, output, overwrite)


def _write_result(
    result: DataFrame,
    output: str,
    output_format: str,
    overwrite: bool,
    materialize_result: Materializer,
) -> DataFrame:
    """Write the result and return a DataFrame that stays valid after scratch table cleanup."""
    spark = result.sparkSession
    if output_format == "csv":
        result = materialize_result(result)
        write_output(spark, output, partial(write_result_csv, result), overwrite)
        return result
    write_output(spark, output, result.write.parquet, overwrite)
    return spark.read.schema(result.schema).parquet(output)


def _report_run(result: DataFrame, summary: RunSummary) -> Run:
    log.info("Wrote %s", summary)
    if summary.has_giant_cluster:
        log.warning(
            "One giant cluster holds %d of the %d records. Unless they are copies, weak matches "
            "have chained; raise the threshold. The levels that pass it are %s",
            summary.largest_cluster,
            summary.total_records,
            summary.passing_levels,
        )
    return Run(result, summary)
