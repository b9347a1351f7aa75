"""Keep clusters and representatives up to date as records are inserted, updated and deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import (
    CLUSTER,
    COUNTRY,
    COUNTRY_L,
    COUNTRY_R,
    ID,
    ID_L,
    ID_R,
    NAME,
    NAME_L,
    NAME_R,
    RESULT_COLUMNS,
)
from firmfold.joins.skew import join_lookup
from firmfold.model import Model
from firmfold.operators.blocking import block_hash, covering_rules
from firmfold.operators.cleaning import clean_records, distinct_spellings, is_usable
from firmfold.operators.clustering import cluster_spellings, spread_over_records
from firmfold.operators.matching import graded_pairs
from firmfold.operators.scoring import matching_columns
from firmfold.plans.changes import (
    VERSION_COLUMNS,
    effective_changes,
    with_initial_version,
)
from firmfold.settings import DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize, scratch_scope
from firmfold.storage.stores import IndexedTable, KeyedTable, hash_parameters

_LEFT = [NAME_L, COUNTRY_L]
_RIGHT = [NAME_R, COUNTRY_R]
_RECORD_COLUMNS = [ID, NAME, COUNTRY, *VERSION_COLUMNS]


class IncrementalClusters:
    """Incremental deduplication on name and country, always equivalent to a full recompute.

    State is stored in two tables under ``folder``. The links table holds matching spelling pairs.
    Links do not depend on which records have those spellings, so pairs of unchanged records are
    never rescored. The members table holds the versioned result rows; deleted or invalid records
    are stored as tombstones with a null cluster.

    Both tables are partitioned, and members are indexed by id, block and cluster, so a batch reads
    only the buckets it touches. Links whose spellings are no longer in use are eventually pruned.

    A batch writes its links first and then upserts the members in a single commit. To recover from
    a failure in between, reapply the batch. Tables built with different settings are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        settings: Settings,
        threshold: float = DEFAULT_THRESHOLD,
        max_upserts: int = 16,
    ):
        self._spark = spark
        self._settings = settings
        self._passing = sorted(model.passing(settings.comparisons, threshold))
        version = hash_parameters(
            settings.blocking_rules, settings.comparisons, self._passing
        )
        self._blocks = F.array(
            *map(block_hash, covering_rules(settings.blocking_rules))
        )
        index_keys = F.when(
            F.isnotnull(CLUSTER), F.array_append(self._blocks, F.xxhash64(CLUSTER))
        )
        self._members = IndexedTable(
            spark, f"{folder}/members-{version}", ID, index_keys, max_upserts
        )
        self._links = KeyedTable(
            spark,
            f"{folder}/links-{version}",
            _LEFT + _RIGHT,
            max_upserts,
            _LEFT,
            self._live_links,
        )

    def start(self, raw: DataFrame) -> None:
        """Run the initial full deduplication and store its state."""
        cleaned = clean_records(raw)
        matching_columns(cleaned, self._settings)
        with scratch_scope(self._spark):
            records = materialize(with_initial_version(cleaned))
            spellings = materialize(distinct_spellings(records))
            matches = materialize(self._matches(spellings))
            self._links.replace(matches.select(*_LEFT, *_RIGHT))
            clustered = cluster_spellings(spellings, matches)
            self._members.replace(
                spread_over_records(records, clustered, keep=VERSION_COLUMNS)
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch: recompute the affected clusters and upsert the rows that changed."""
        members = self._members.read(near=changes)
        with scratch_scope(self._spark):
            changed = materialize(effective_changes(changes, members, keep=[CLUSTER]))
            if changed.isEmpty():
                return
            incoming = clean_records(
                changed.filter("NOT is_deleted"), keep=VERSION_COLUMNS
            )
            tombstones = changed.filter(F.col("is_deleted") | ~is_usable()).select(
                ID, *VERSION_COLUMNS
            )

            affected_clusters = self._link_arrivals(incoming).union(
                changed.select(CLUSTER)
            )
            affected_members = self._members.find(
                affected_clusters.select(F.xxhash64(CLUSTER))
            )
            unchanged = affected_members.join(changed, ID, "left_anti")
            unchanged = unchanged.select(
                *_RECORD_COLUMNS, _cluster_assignment().alias("before")
            )

            records = materialize(
                unchanged.unionByName(incoming, allowMissingColumns=True)
            )
            updates = self._recluster(records).filter(
                ~_cluster_assignment().eqNullSafe(F.col("before"))
            )
            self._members.upsert(
                updates.drop("before").unionByName(tombstones, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        """Return the current result rows, excluding tombstones."""
        return (
            self._members.read()
            .filter(F.col(CLUSTER).isNotNull())
            .select(*RESULT_COLUMNS)
        )

    def _matches(
        self, spellings: DataFrame, others: DataFrame | None = None
    ) -> DataFrame:
        rules = self._settings.blocking_rules
        comparisons = self._settings.comparisons
        return graded_pairs(spellings, rules, comparisons, self._passing, others)

    def _link_arrivals(self, incoming: DataFrame) -> DataFrame:
        """Upsert the links of the incoming spellings and return the cluster ids they match."""
        incoming_spellings = distinct_spellings(incoming).select(ID, NAME, COUNTRY)
        block_members = self._in_blocks_of(incoming).select(
            F.col(CLUSTER).alias(ID), NAME, COUNTRY
        )
        candidates = materialize(
            block_members.distinct().unionByName(incoming_spellings)
        )
        matches = materialize(
            self._matches(incoming_spellings, candidates).select(*_LEFT, *_RIGHT, ID_R)
        )
        self._links.upsert(matches.drop(ID_R).distinct())
        return matches.select(F.col(ID_R).alias(CLUSTER))

    def _recluster(self, records: DataFrame) -> DataFrame:
        """Recluster records using the stored links. The input must contain complete clusters."""
        spellings = materialize(distinct_spellings(records))
        lookup_keys = spellings.select(NAME, COUNTRY).toDF(*_LEFT)
        links = _filter_links_to_spellings(
            self._links.read(lookup_keys, with_superseded=True), spellings
        )
        clustered = cluster_spellings(spellings, links)
        return spread_over_records(
            records, clustered, keep=[*VERSION_COLUMNS, "before"]
        )

    def _in_blocks_of(self, rows: DataFrame) -> DataFrame:
        return self._members.find(rows.select(F.explode(self._blocks)))

    def _live_links(self, links: DataFrame) -> DataFrame:
        endpoints = (
            links.select(*_LEFT).union(links.select(*_RIGHT)).toDF(NAME, COUNTRY)
        )
        active_spellings = materialize(
            distinct_spellings(self._in_blocks_of(endpoints))
        )
        return _filter_links_to_spellings(links, active_spellings).select(links.columns)


def _filter_links_to_spellings(links: DataFrame, spellings: DataFrame) -> DataFrame:
    """Keep the links with both endpoints in ``spellings`` and attach the endpoint ids."""
    joined = links
    for id_column, join_keys in ((ID_L, _LEFT), (ID_R, _RIGHT)):
        lookup = spellings.select(ID, NAME, COUNTRY).toDF(id_column, *join_keys)
        joined = join_lookup(joined, lookup, join_keys, keys_like=links)
    return joined


def _cluster_assignment() -> Column:
    """Return a struct of the result columns derived from clustering."""
    return F.struct(*(name for name in RESULT_COLUMNS if name not in _RECORD_COLUMNS))
