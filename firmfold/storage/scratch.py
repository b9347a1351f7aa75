"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the lineage of iterative jobs, lets multiple consumers reuse one
computation and protects against executor loss. Parquet also gives Spark accurate size statistics
for join planning and enables column pruning downstream.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_CONF = {
    # Shuffle files are not needed once the table is written. Clean them up immediately, or they
    # fill the executors' disks until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the Spark-managed heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Materializer = Callable[[DataFrame], DataFrame]

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_local_folder: str | None = None


def name_local_folder(directory: str | None) -> None:
    """Set the fallback checkpoint directory for local mode. It is never used on a cluster."""
    global _local_folder
    _local_folder = directory


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured explicitly."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or (_local_folder if is_local else None)
    )
    if not checkpoint_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/firmfold-{app_id}/{label}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    conf = rows.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            conf.set(key, value)
        rows.write.parquet(path)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    return _materialize(rows, _scoped_paths.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Track the tables that ``materialize`` creates in this scope and delete them on exit.

    Yields a function that materializes a result in the parent scope, so it outlives this one.
    """
    parent_paths = _scoped_paths.get()
    scratch_paths = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield lambda rows: _materialize(rows, parent_paths)
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def _materialize(rows: DataFrame, scope: list[str] | None) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "table")
    if scope is not None:
        scope.append(path)
    return write_and_read(rows, path)
