from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from firmfold.storage import scratch
from firmfold.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from firmfold.storage.stores import (
    IndexedTable,
    KeyedTable,
    StageStore,
    fingerprint_rows,
)
from tests.support.results import assert_rows


def make_key_value_df(spark, *rows: tuple):
    return create_local_dataframe(spark, rows, "key string, value string")


def test_latest_upsert_wins_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_upserts=3)
    expected = {}
    for i in range(6):
        updates = {"shared": str(i), f"own {i}": None}
        table.upsert(make_key_value_df(spark, *updates.items()))
        expected |= updates
        assert_rows(KeyedTable(spark, str(tmp_path), ["key"]).read(), expected.items())
    assert len(table.superseded_folders()) == 4


def test_only_buckets_affected_by_upserts_are_read_and_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_upserts=1, lookup=["key"])
    expected = dict.fromkeys(map(str, range(99)), "old")
    table.replace(make_key_value_df(spark, *expected.items()))
    for value in ("newer", "newest"):
        table.upsert(update_df := make_key_value_df(spark, ("7", value)))
    assert (
        len(
            {Path(file).parent.name for file in table.read(near=update_df).inputFiles()}
        )
        == 1
    )
    assert len(list(tmp_path.glob("*-snapshot.*/bucket=*"))) == 1
    assert_rows(table.read(), (expected | {"7": "newest"}).items())


def test_index_lookup_uses_current_values_and_compaction_drops_stale_entries(
    spark, tmp_path
):
    table = IndexedTable(
        spark, str(tmp_path), "key", F.array(F.xxhash64("value")), max_upserts=1
    )

    def find_keys(value: str):
        return table.find(spark.range(1).select(F.xxhash64(F.lit(value)))).select("key")

    table.replace(make_key_value_df(spark, ("a", "x"), ("b", "x"), ("c", "y")))
    table.upsert(make_key_value_df(spark, ("a", "y"), ("c", "x")))
    assert_rows(find_keys("x"), [("b",), ("c",)])
    assert_rows(find_keys("z"), [])
    table.upsert(make_key_value_df(spark, ("d", "y")))
    assert_rows(find_keys("y"), [("a",), ("d",)])
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("index/*-snapshot.*"))).count() == 3
    )


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark, ("a", "old")))
    previous_df = table.read()
    table.replace(make_key_value_df(spark, ("b", "new")))
    assert_rows(previous_df, [("a", "old")])
    assert_rows(table.read(), [("b", "new")])


def test_stage_writes_are_atomic_and_commits_are_idempotent(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.stage("a", lambda: spark.range(4).selectExpr("1 / (id - 3) AS ratio"))
    assert not store.paths()
    for _ in range(2):
        store.commit("a", make_key_value_df(spark, ("k", "v")))
    assert_rows(store.read_all(), [("k", "v")])


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    first, second = ("a", None), ("b", "c")
    variants = [
        (first, second),
        ((None, "a"), second),
        (first, second, second),
        (second, first),
    ]
    *fingerprints, reordered_fingerprint = (
        fingerprint_rows(make_key_value_df(spark, *rows)) for rows in variants
    )
    assert len(set(fingerprints)) == 3 and reordered_fingerprint == fingerprints[0]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain:
        scoped_df = materialize(spark.range(4))
        scoped_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        retained_df = retain(scoped_df)
    assert (
        scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        and not scoped_file.exists()
    )
    assert (outer_df.count(), retained_df.count()) == (3, 4)


def test_local_session_requires_explicit_checkpoint_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    monkeypatch.setattr(scratch, "_local_folder", None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    scratch.name_local_folder("mine")
    assert get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={})) == "mine"


def test_cluster_session_never_falls_back_to_local_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(scratch, "_local_folder", "mine")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
