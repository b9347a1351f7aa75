"""Queries that cluster precomputed pair scores, publish the results and check cluster quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, ID, NAME
from firmfold.graph.components import assign_clusters, connected_components
from firmfold.operators import clustering, representatives
from firmfold.operators.cleaning import clean_records
from firmfold.operators.pair_tables import between, match_edges, filter_by_threshold
from firmfold.queries.inputs import cleaned_mentions, cleaned_records, verdicts
from firmfold.reports import clusters, structure
from firmfold.reports.scores import clustering_accuracy
from firmfold.settings import DEFAULT_THRESHOLD, SUGGESTED_THRESHOLDS
from firmfold.sources.results import read_result_csv, write_result_csv
from firmfold.sources.tables import read_table
from firmfold.storage.outputs import write_output
from firmfold.storage.scratch import materialize, new_scratch_path


def cluster_records(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assign each company record to a cluster; unmatched records form singleton clusters."""
    return _members(spark, data_dir, threshold).select(ID, CLUSTER)


def cluster_matched_only(
    spark: SparkSession, data_dir: str, progress_folder: str | None = None
) -> DataFrame:
    """Cluster only the matched ids. Reuse the same ``progress_folder`` to resume a run."""
    checkpoint_dir = progress_folder or new_scratch_path(spark, "progress")
    return clustering.cluster_matched_ids(
        _read_scores(spark, data_dir), progress_folder=checkpoint_dir
    )


def cluster_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source company id to its canonical company id."""
    records = cleaned_records(spark, data_dir, "company_id")
    return clustering.cluster_source_ids(
        records, _read_scores(spark, data_dir), "company_id"
    )


def attach_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each legacy cluster's representative to all of its members."""
    return representatives.sort_result(_build_legacy_result(spark, data_dir))


def analyze_result_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the legacy clusters as CSV, then read the files back and compute statistics."""
    output = output or new_scratch_path(spark, "result")
    write_result_csv(_build_legacy_result(spark, data_dir), output)
    return clusters.result_statistics(read_result_csv(spark, output))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster statistics for the same scores at each suggested threshold."""
    records = cleaned_records(spark, data_dir)
    return clusters.threshold_sweep(
        records, _read_scores(spark, data_dir), SUGGESTED_THRESHOLDS
    )


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster count and cumulative share of records for each cluster size."""
    return clusters.size_distribution(_members(spark, data_dir))


def deduplicated_companies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one row per company as plain Parquet, overwriting ``folder`` if it exists."""
    raw = read_table(spark, data_dir, "company_records").withColumn(
        "display_name", F.col(NAME)
    )
    records = clean_records(raw, keep=["display_name", "source_system"])
    members = materialize(
        clustering.cluster_records(records, _read_scores(spark, data_dir))
    )
    companies = clusters.build_company_table(members)
    folder = folder or new_scratch_path(spark, "companies")
    write_output(spark, folder, companies.write.parquet, overwrite=True)
    return spark.read.parquet(folder)


def company_alias_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each alias to its canonical company name, with mention counts."""
    members = materialize(_members(spark, data_dir))
    return clusters.build_alias_directory(members, cleaned_mentions(spark, data_dir))


def cluster_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge density and score statistics per cluster; low density suggests chaining."""
    scores = _read_scores(spark, data_dir)
    edges = between(filter_by_threshold(scores), cleaned_records(spark, data_dir))
    return structure.cohesion(connected_components(edges), scores)


def hub_records(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` records by degree. Unconnected neighbours suggest a placeholder name."""
    return structure.find_hubs(
        cleaned_records(spark, data_dir), _load_match_edges(spark, data_dir), top
    )


def cluster_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridge edges in each cluster; a false-positive bridge merges two companies."""
    edges = _load_match_edges(spark, data_dir)
    return structure.bridges(connected_components(edges), edges)


def chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each record to its representative; long chains are less reliable."""
    edges = _load_match_edges(spark, data_dir)
    members = assign_clusters(
        cleaned_records(spark, data_dir), connected_components(edges)
    )
    return structure.chain_depth(materialize(members), edges)


def weak_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy cluster members with low similarity to their representative."""
    return structure.find_weak_members(_build_legacy_result(spark, data_dir))


def cluster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the current and legacy clusters on the reviewed pairs."""
    clusterings = {
        "current": _members(spark, data_dir),
        "legacy": _read_legacy_clusters(spark, data_dir),
    }
    return clustering_accuracy(clusterings, materialize(verdicts(spark, data_dir)))


def cluster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy clusters are unchanged, split or merged, so their ids can be migrated."""
    return clusters.cluster_changes(
        _members(spark, data_dir), _read_legacy_clusters(spark, data_dir)
    )


def cluster_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with clerical review verdicts overriding the scores, and flag remaining conflicts."""
    ids = cleaned_records(spark, data_dir).select(ID)
    scores = _read_scores(spark, data_dir)
    return clustering.cluster_with_verdicts(ids, scores, verdicts(spark, data_dir))


def split_oversized_clusters(
    spark: SparkSession, data_dir: str, max_size: int = 10
) -> DataFrame:
    """Cluster the records, raising the threshold only for clusters larger than ``max_size``."""
    ids = cleaned_records(spark, data_dir).select(ID)
    return clustering.split_oversized_clusters(
        ids, _read_scores(spark, data_dir), max_size
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_scores")


def _load_match_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    records = cleaned_records(spark, data_dir)
    return materialize(match_edges(_read_scores(spark, data_dir), among=records))


def _members(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    records = cleaned_records(spark, data_dir)
    return clustering.cluster_records(records, _read_scores(spark, data_dir), threshold)


def _read_legacy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_clusters").filter(
        F.col(CLUSTER).isNotNull()
    )


def _build_legacy_result(spark: SparkSession, data_dir: str) -> DataFrame:
    members = cleaned_records(spark, data_dir).join(
        _read_legacy_clusters(spark, data_dir), ID
    )
    return representatives.attach_representatives(materialize(members))
