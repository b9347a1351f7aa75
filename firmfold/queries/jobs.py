"""End-to-end deduplication jobs on the company tables, in several configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import ID, MENTION_ID, REQUIRED_COLUMNS
from firmfold.model import HAND_SET_MODEL, Model
from firmfold.operators.cleaning import require_columns
from firmfold.plans import discovery
from firmfold.plans.changes import CompanyTable, split_into_batches
from firmfold.plans.dedupe import dedupe_table, deduplicate
from firmfold.plans.incremental import IncrementalClusters
from firmfold.plans.staged import StagedRun
from firmfold.plans.tuning import tune
from firmfold.queries.inputs import cleaned_mentions, cleaned_records, reviewed_pairs
from firmfold.reports.clusters import summarise_run
from firmfold.settings import (
    DEFAULT_THRESHOLD,
    STRICT_SETTINGS,
    Settings,
    minhash_rule,
    prefix_rule,
)
from firmfold.sources.documents import bundled_settings, load_settings
from firmfold.sources.tables import read_table
from firmfold.storage.scratch import new_scratch_path

CHANGE_BATCHES = 3


def dedupe_given_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = HAND_SET_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Deduplicate the company records with the default blocking rules and the given model."""
    return _dedupe_records(spark, data_dir, output, threshold=threshold, model=model)


def dedupe_from_settings_file(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    document: str | None = None,
) -> DataFrame:
    """Train and deduplicate using a JSON settings file, defaulting to the bundled template."""
    settings = (
        load_settings(spark, document) if document else bundled_settings("template")
    )
    return _dedupe_records(spark, data_dir, output, settings=settings)


def dedupe_custom_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and deduplicate with the bundled custom SQL blocking rules and comparison levels."""
    settings = bundled_settings("free_conditions")
    return _dedupe_records(spark, data_dir, output, settings=settings)


def dedupe_across_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate for high recall, allowing a company's cluster to span multiple countries."""
    settings = Settings((prefix_rule(2), prefix_rule(3, same_country=False)))
    options = {"threshold": 0.4, "settings": settings, "model": HAND_SET_MODEL}
    return _dedupe_records(spark, data_dir, output, **options)


def dedupe_by_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate with MinHash buckets instead of the country rule, for very large country blocks.

    This compares under 1% of unrelated name pairs and still links about 99% of the records that
    the default rules link, without adding any new links.
    """
    settings = Settings((prefix_rule(4), minhash_rule()))
    return _dedupe_records(
        spark, data_dir, output, settings=settings, model=HAND_SET_MODEL
    )


def dedupe_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the heavily duplicated mentions, using strict blocking to scale to large inputs."""
    mentions = read_table(spark, data_dir, "company_mentions")
    require_columns(mentions, [MENTION_ID, *REQUIRED_COLUMNS])
    return dedupe_table(
        mentions.select(F.col(MENTION_ID).alias(ID), *REQUIRED_COLUMNS).distinct(),
        _resolve_output_folder(spark, output),
        settings=STRICT_SETTINGS,
        model=HAND_SET_MODEL,
        output_format="parquet",
    ).result


def unknown_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentioned companies that match no company record, with their mention counts."""
    mentions = cleaned_mentions(spark, data_dir).withColumnRenamed(MENTION_ID, ID)
    records = cleaned_records(spark, data_dir)
    return discovery.unknown_companies(
        mentions, records, HAND_SET_MODEL, STRICT_SETTINGS
    )


def dedupe_strict_restartable(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate with strict settings, checkpointing after scoring and resuming in a new run."""
    folder = _resolve_output_folder(spark, folder)

    def start_run() -> StagedRun:
        records = _records(spark, data_dir)
        return StagedRun(
            records, folder, HAND_SET_MODEL, STRICT_SETTINGS, threshold=0.9
        )

    start_run().scored_pairs()
    return start_run().result()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the company records with ``HAND_SET_MODEL`` and return summary statistics."""
    result = deduplicate(cleaned_records(spark, data_dir), model=HAND_SET_MODEL)
    input_count = (
        _records(spark, data_dir).agg(F.count("*")).scalar().alias("input_records")
    )
    return summarise_run(result, DEFAULT_THRESHOLD).select(input_count, "*")


def tune_linkage_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune rules, cut-offs, m values and thresholds on labelled pairs; return one row per trial."""
    return tune(
        cleaned_records(spark, data_dir), reviewed_pairs(spark, data_dir)
    ).report


def upsert_company_changes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = CHANGE_BATCHES,
) -> DataFrame:
    """Write the initial company records, then merge the change log into them in batches."""
    table = CompanyTable(spark, _resolve_output_folder(spark, folder))
    table.start(_records(spark, data_dir))
    for batch in split_into_batches(
        read_table(spark, data_dir, "company_changes"), batches
    ):
        table.apply(batch)
    return table.read()


def dedupe_incremental(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = CHANGE_BATCHES,
) -> DataFrame:
    """Deduplicate the company records, then update the result incrementally from the change log."""
    settings = Settings((prefix_rule(2),))
    clusters = IncrementalClusters(
        spark, _resolve_output_folder(spark, folder), HAND_SET_MODEL, settings
    )
    clusters.start(_records(spark, data_dir))
    for batch in split_into_batches(
        read_table(spark, data_dir, "company_changes"), batches
    ):
        clusters.apply(batch)
    return clusters.read()


def _dedupe_records(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> DataFrame:
    return dedupe_table(
        _records(spark, data_dir), _resolve_output_folder(spark, output), **options
    ).result


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_records")


def _resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_path(spark, "result")
