from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, NAME_L, NAME_R
from firmfold.functions.rows import create_local_dataframe
from firmfold.limits import TABLE_BUCKETS
from firmfold.model import HAND_SET_MODEL
from firmfold.plans import incremental
from firmfold.plans.changes import CompanyTable, split_into_batches
from firmfold.plans.incremental import IncrementalClusters
from firmfold.settings import STRICT_SETTINGS
from firmfold.sources.tables import PAIR_SCORE_SCHEMA
from firmfold.streaming.clusters import cluster_table, merge_scores
from tests.support.brute_force import Record, brute_force_deduplicate, jaro_winkler
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, make_records_df

# MIDDLE matches both SHORT and LONG, but SHORT and LONG do not match each other.
SHORT = "brelvane"
MIDDLE = "brelvane pumps"
LONG = "brelvane pumps and valves"


def make_changes_df(spark, *changes: tuple[int, int, int, str | None]) -> DataFrame:
    """Create a change log from (change id, day, record id, new name) tuples.

    A name of None marks a delete.
    """
    rows = [
        (
            change_id,
            datetime(2025, 1, day, tzinfo=UTC),
            record_id,
            name is None,
            name,
            name and "US",
        )
        for change_id, day, record_id, name in changes
    ]
    schema = f"change_id long, changed_at timestamp, {ID} long, is_deleted boolean"
    return create_local_dataframe(
        spark, rows, f"{schema}, {NAME} string, {COUNTRY} string"
    )


def full_recompute(names: dict[int, str]) -> list[tuple]:
    records = [Record(record_id, name, "US") for record_id, name in names.items()]
    return brute_force_deduplicate(
        records, lambda a, b: jaro_winkler(a.name, b.name) >= 0.9
    )


@pytest.fixture
def clusters(spark, tmp_path) -> IncrementalClusters:
    store = IncrementalClusters(spark, str(tmp_path), HAND_SET_MODEL, STRICT_SETTINGS)
    names = enumerate([SHORT, MIDDLE, LONG, "ox"], 1)
    store.start(
        make_records_df(spark, [(record_id, name, "US") for record_id, name in names])
    )
    return store


@pytest.fixture
def buckets_read(spark, monkeypatch):
    """Use 32 buckets for new tables and yield a set that tracks the bucket paths read."""
    bucket_paths = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *paths: str) -> DataFrame:
        bucket_paths.update(path for path in paths if "bucket=" in path)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    with configured(spark, {TABLE_BUCKETS.setting: 32}):
        yield bucket_paths


def test_single_change_reads_only_affected_buckets(spark, tmp_path, buckets_read):
    names = {
        n: sha1(bytes(n // 2)).hexdigest()[:12] + "x" * (n % 2) for n in range(300)
    }
    store = IncrementalClusters(spark, str(tmp_path), HAND_SET_MODEL, STRICT_SETTINGS)
    store.start(
        make_records_df(
            spark, [(record_id, name, "US") for record_id, name in names.items()]
        )
    )
    store.apply(make_changes_df(spark, (1, 2, 0, names[9])))
    assert len(buckets_read) <= 12 and len(list(tmp_path.rglob("bucket=*"))) > 90
    assert_rows(store.read(), full_recompute(names | {0: names[9]}))


def test_single_score_reads_only_affected_buckets(spark, tmp_path, buckets_read):
    table = cluster_table(spark, str(tmp_path))
    scored_at = datetime(2025, 1, 1, tzinfo=UTC)
    for pairs in ([(n, n + 1) for n in range(0, 400, 2)], [(1, 8)]):
        scores = create_local_dataframe(
            spark, [(*pair, 1.0, scored_at) for pair in pairs], PAIR_SCORE_SCHEMA
        )
        merge_scores(table, scores, 0.5)
    assert len(buckets_read) <= 4 and len(list(tmp_path.rglob("bucket=*"))) > 60
    assert_rows(
        table.read().filter(f"{CLUSTER} = 0").select(ID), [(0,), (1,), (8,), (9,)]
    )


def test_links_of_removed_spelling_are_dropped_and_restored_on_reinsert(
    spark, tmp_path
):
    store = IncrementalClusters(
        spark, str(tmp_path), HAND_SET_MODEL, STRICT_SETTINGS, max_upserts=1
    )
    with configured(spark, {TABLE_BUCKETS.setting: 1}):
        store.start(
            make_records_df(
                spark, [(1, SHORT, "US"), (2, MIDDLE, "US"), (3, LONG, "US")]
            )
        )
    store.apply(make_changes_df(spark, (1, 2, 2, SHORT)))
    store.apply(make_changes_df(spark, (2, 3, 4, MIDDLE)))
    snapshot = spark.read.parquet(*map(str, tmp_path.glob("links-*/*-snapshot.*")))
    assert_rows(snapshot.select(NAME_L, NAME_R), [(SHORT, SHORT)])
    assert_rows(store.read(), full_recompute({1: SHORT, 2: SHORT, 3: LONG, 4: MIDDLE}))


def test_batches_cover_change_log_exactly_once_and_in_order(spark):
    ids = [-(2**63), -1, 0, 5, 2**63 - 1]
    batches = split_into_batches(
        make_changes_df(spark, *((change_id, 1, 1, "a") for change_id in ids)), 3
    )
    assert [row[0] for batch in batches for row in sorted(collect_tuples(batch))] == ids


def test_late_and_replayed_changes_do_not_overwrite_newer_ones(spark, tmp_path):
    table = CompanyTable(spark, str(tmp_path))
    table.start(
        make_records_df(spark, [(1, "a", "US"), (2, "b", "US"), (3, None, None)])
    )
    first_batch = make_changes_df(
        spark, (1, 5, 1, "new"), (2, 5, 2, None), (3, 5, 4, "x"), (4, 5, 4, "tie")
    )
    late_batch = make_changes_df(
        spark, (5, 4, 1, None), (6, 4, 2, "old"), (7, 1, 9, None)
    )
    for batch in (first_batch, late_batch, first_batch):
        table.apply(batch)
    assert_rows(
        table.read(), [(1, "new", "US", 1), (3, None, None, None), (4, "tie", "US", 4)]
    )


def test_clusters_split_and_merge_and_only_new_spellings_are_scored(
    spark, clusters, monkeypatch
):
    scored_names = []
    original_graded_pairs = incremental.graded_pairs

    def graded_pairs_spy(spellings: DataFrame, *args) -> DataFrame:
        scored_names.extend(name for (name,) in collect_tuples(spellings.select(NAME)))
        return original_graded_pairs(spellings, *args)

    monkeypatch.setattr(incremental, "graded_pairs", graded_pairs_spy)
    clusters.apply(make_changes_df(spark, (1, 2, 2, None), (2, 2, 4, "!!!")))
    expected_after_split = full_recompute({1: SHORT, 3: LONG})
    assert [row[0] for row in sorted(expected_after_split)] == [1, 3]
    assert_rows(clusters.read(), expected_after_split)

    clusters.apply(make_changes_df(spark, (3, 3, 0, MIDDLE), (4, 1, 2, "too late")))
    assert_rows(clusters.read(), full_recompute({0: MIDDLE, 1: SHORT, 3: LONG}))
    assert scored_names == [MIDDLE]


def test_interrupted_batch_recovers_on_retry_and_replay_writes_nothing(
    spark, clusters, tmp_path
):
    def interrupt(*_, **__):
        raise InterruptedError

    batch = make_changes_df(spark, (1, 2, 1, "ox"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "spread_over_records", interrupt)
        clusters.apply(batch)
    assert_rows(
        clusters.read(), full_recompute({1: SHORT, 2: MIDDLE, 3: LONG, 4: "ox"})
    )

    clusters.apply(batch)
    files_before_replay = set(tmp_path.rglob("*"))
    clusters.apply(batch)
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert_rows(clusters.read(), full_recompute({1: "ox", 2: MIDDLE, 3: LONG, 4: "ox"}))
