"""Parquet stores that persist across runs: committed stages and upsertable tables.

Files are never renamed, overwritten or deleted, so writes are safe on object stores and the last
committed state stays readable after an interruption. Each directory assumes a single writer.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmfold.joins.skew import join_lookup
from firmfold.limits import TABLE_BUCKETS
from firmfold.storage import files
from firmfold.storage.scratch import materialize, write_and_read

_BUCKET, _HANDLE = "bucket", "handle"


def fingerprint_rows(df: DataFrame) -> str:
    """Return a hash of the DataFrame's schema and contents, independent of row order."""
    columns = [F.col(name) for name in df.columns]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")
    return hash_parameters(
        df.dtypes, tuple(df.agg(F.count("*"), F.sum(row_hash)).first())
    )


def hash_parameters(*parameters: object) -> str:
    """Return a short hex digest of the parameters."""
    return hashlib.sha256(repr(parameters).encode()).hexdigest()[:24]


class StageStore:
    """A store of named tables that become visible only once fully written.

    Each write attempt uses its own directory and then creates an empty commit marker with the same
    name. Directories without a marker are ignored.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._folder = store_dir.rstrip("/")
        self._stages: dict[str, DataFrame] = {}

    def paths(self) -> dict[str, str]:
        """Return the path of each committed table, keyed and sorted by name."""
        markers = files.children(self._spark, f"{self._folder}/_committed")
        return {
            marker.rpartition(".")[0]: f"{self._folder}/{marker}" for marker in markers
        }

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Write and commit a table. If a name is committed twice, only one version is visible."""
        with self.attempt(name) as path:
            return write_and_read(df, path)

    @contextmanager
    def attempt(self, name: str) -> Iterator[str]:
        """Yield a new path and commit it under ``name`` if the block exits without an error."""
        attempt_name = f"{name}.{uuid.uuid4().hex}"
        yield f"{self._folder}/{attempt_name}"
        files.write_text(self._spark, f"{self._folder}/_committed/{attempt_name}", "")

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building and committing it only if it does not exist."""
        if name not in self._stages:
            path = self.paths().get(name)
            stage_df = (
                self._spark.read.parquet(path) if path else self.commit(name, build())
            )
            self._stages[name] = stage_df
        return self._stages[name]

    def read_all(self) -> DataFrame:
        """Read the union of all committed tables, for stores used as append-only outputs."""
        if not (paths := self.paths()):
            raise FileNotFoundError(f"Nothing has been committed to {self._folder}")
        return self._spark.read.parquet(*paths.values())

    def within(self, name: str) -> "StageStore":
        """Return a separate store rooted at the named subdirectory."""
        return StageStore(self._spark, f"{self._folder}/{name}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as snapshots plus subsequent upserts.

    An upsert writes only the changed rows. After ``max_upserts`` upserts, the affected buckets are
    compacted into new snapshots, which bounds read amplification. Keys must not be null.

    lookup: key columns used to hash-partition the table, so that ``read`` can prune buckets.
    compaction_filter: drops obsolete rows from new snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        max_upserts: int = 16,
        lookup: Sequence[str] = (),
        compaction_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._store = StageStore(spark, table_dir)
        self._folder = table_dir
        self._keys = list(keys)
        self._lookup = list(lookup)
        self._max_upserts = max_upserts
        self._still_needed = compaction_filter

    def exists(self) -> bool:
        return bool(self._store.paths())

    def read(
        self, near: DataFrame | None = None, with_superseded: bool = False
    ) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame.

        near: rows with the lookup columns; only the buckets that could contain them are read.
        with_superseded: allow older row versions in the result, which avoids a join and a shuffle.
        """
        schema, num_buckets = self._layout()
        buckets = range(num_buckets)
        if near is not None:
            keys_df = near.select(
                [F.col(name).cast(schema[name].dataType) for name in self._lookup]
            )
            buckets = [
                row[0]
                for row in keys_df.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        return self._read_buckets(
            (f"{_BUCKET}={bucket}" for bucket in buckets), with_superseded
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents. Readers see the previous version until the write commits."""
        self._commit("whole", df, TABLE_BUCKETS.of(self._spark) if self._lookup else 1)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        if not self.exists():
            self.replace(df)
            return
        num_buckets = self._layout()[1]
        if all(
            name.endswith("upsert")
            for name in list(self._store.paths())[-self._max_upserts :]
        ):
            to_compact = [
                bucket
                for bucket, (_, upserts) in self._live_folders().items()
                if upserts
            ]
            self._commit(
                "snapshot",
                self._still_needed(self._read_buckets(to_compact)),
                num_buckets,
            )
        self._commit("upsert", df, num_buckets)

    def superseded_folders(self) -> list[str]:
        """List cleanup candidates: directories needed only by readers of older versions."""
        live_paths = {
            path
            for entry in self._live_folders().values()
            for dirs in entry
            for path in dirs
        }
        commit_paths = self._store.paths().values()
        all_paths = {
            f"{path}/{bucket}"
            for path in commit_paths
            for bucket in self._buckets_in(path)
        }
        return sorted(all_paths - live_paths)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(0), *self._lookup), F.lit(num_buckets))

    def _layout(self) -> tuple[StructType, int]:
        """Return the schema and bucket count recorded by the latest commit."""
        if not (paths := list(self._store.paths().values())):
            raise FileNotFoundError(f"Nothing has been committed to {self._folder}")
        layout = json.loads(files.read_text(self._spark, f"{paths[-1]}/_layout.json"))
        return StructType.fromJson(layout["schema"]).toNullable(), layout["buckets"]

    def _commit(self, commit_type: str, df: DataFrame, num_buckets: int) -> None:
        last_version = max(
            (int(name.partition("-")[0]) for name in self._store.paths()), default=0
        )
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets))
        bucketed_df = (
            bucketed_df.hint("rebalance", _BUCKET) if num_buckets > 1 else bucketed_df
        )
        with self._store.attempt(f"{last_version + 1:010d}-{commit_type}") as path:
            bucketed_df.write.partitionBy(_BUCKET).parquet(path)
            layout = {"schema": df.schema.jsonValue(), "buckets": num_buckets}
            files.write_text(self._spark, f"{path}/_layout.json", json.dumps(layout))

    def _buckets_in(self, path: str) -> list[str]:
        return [
            name
            for name in files.children(self._spark, path)
            if name.startswith(_BUCKET)
        ]

    def _live_folders(self) -> dict[str, tuple[list[str], list[str]]]:
        """Map each bucket to the paths of its latest snapshot, if any, and subsequent upserts."""
        live_paths = {}
        for name, path in reversed(self._store.paths().items()):
            for bucket in self._buckets_in(path):
                snapshot, upserts = live_paths.setdefault(bucket, ([], []))
                if not snapshot:
                    (upserts if name.endswith("upsert") else snapshot).append(
                        f"{path}/{bucket}"
                    )
            if name.endswith("whole"):
                break
        return live_paths

    def _read_buckets(
        self, buckets: Iterable[str], with_superseded: bool = False
    ) -> DataFrame:
        schema = self._layout()[0]
        live_paths = self._live_folders()
        bucket_paths = [
            live_paths[bucket] for bucket in buckets if bucket in live_paths
        ]
        snapshots, upserts = (
            [path for entry in bucket_paths for path in entry[i]] for i in (0, 1)
        )
        reader = self._spark.read.schema(schema)
        if with_superseded or not upserts:
            return reader.parquet(*snapshots, *upserts)
        latest_df = upserts_df = reader.parquet(*upserts)
        if any(len(bucket_upserts) > 1 for _, bucket_upserts in bucket_paths):
            window = Window.partitionBy(*self._keys).orderBy(
                F.desc("_metadata.file_path")
            )
            latest_df = upserts_df.withColumn(
                "_age", F.row_number().over(window)
            ).filter("_age = 1")
        unchanged_df = reader.parquet(*snapshots).join(
            upserts_df, self._keys, "left_anti"
        )
        return unchanged_df.select(schema.names).union(latest_df.select(schema.names))


class IndexedTable:
    """A partitioned ``KeyedTable`` with a secondary index for lookups by non-key values.

    index_keys: an array of hashes per row, each stored in the index's ``handle`` column.

    The index is written first and may contain stale entries, so an interrupted write never leaves
    a row unindexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: str,
        index_keys: Column,
        max_upserts: int = 16,
    ):
        self._key, self._handles = key, index_keys
        self._rows = KeyedTable(spark, f"{table_dir}/rows", [key], max_upserts, [key])
        self._index = KeyedTable(
            spark,
            f"{table_dir}/index",
            [_HANDLE, key],
            max_upserts,
            [_HANDLE],
            self._current_entries,
        )

    def exists(self) -> bool:
        return self._rows.exists()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets of the keys in ``near``."""
        return self._rows.read(near)

    def find(self, index_keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching any index key in the given single-column DataFrame."""
        index_keys_df = materialize(index_keys_df.toDF(_HANDLE).distinct())
        index_df = self._index.read(index_keys_df, with_superseded=True)
        entries_df = materialize(
            join_lookup(index_df, index_keys_df, [_HANDLE], "left_semi")
        )
        candidates_df = entries_df.select(F.col(self._key).alias("_listed"), _HANDLE)
        is_current = F.array_contains(self._handles, F.col(_HANDLE))
        join_condition = (F.col(self._key) == F.col("_listed")) & is_current
        return self._rows.read(entries_df).join(
            candidates_df, join_condition, "left_semi"
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents."""
        self._rows.replace(self._indexed(df))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        self._rows.upsert(self._indexed(df))

    def superseded_folders(self) -> list[str]:
        return self._rows.superseded_folders() + self._index.superseded_folders()

    def _indexed(self, df: DataFrame) -> DataFrame:
        df = materialize(df)
        self._index.upsert(self._entries(df))
        return df

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(F.array_distinct(self._handles)).alias(_HANDLE), self._key
        )

    def _current_entries(self, index_df: DataFrame) -> DataFrame:
        return index_df.join(
            self._entries(self._rows.read(index_df)), index_df.columns, "left_semi"
        )
