"""Keep a stored company table in sync with a change log of inserts, updates and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME
from firmfold.operators.cleaning import require_columns
from firmfold.storage.scratch import materialize, scratch_scope
from firmfold.storage.stores import KeyedTable

# Columns that order a record's changes. Both are null for a record that has never changed.
VERSION_COLUMNS = ("changed_at", "last_change_id")


def split_into_batches(changes: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a change log into at most ``max_batches`` consecutive ``change_id`` ranges."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // max_batches + 1
    return [
        changes.filter(
            F.col("change_id").between(start, min(start + range_size - 1, max_id))
        )
        for start in range(min_id, max_id + 1, range_size)
    ]


def with_initial_version(records: DataFrame) -> DataFrame:
    """Add null version columns, so that any change supersedes the record."""
    return records.selectExpr(
        "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS last_change_id"
    )


def effective_changes(
    changes: DataFrame, target: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each record, if it is newer than the version in ``target``.

    The version check makes redelivered changes, late-arriving changes and replayed batches safe.

    keep: columns of ``target`` to add to the changes; they are null for a new record.
    """
    fields = ["changed_at", "change_id", "is_deleted", NAME, COUNTRY]
    require_columns(changes, [ID, *fields])
    latest_changes = materialize(
        changes.groupBy(ID)
        .agg(F.max(F.struct(*fields)).alias("latest"))
        .select(ID, "latest.*")
        .withColumnRenamed("change_id", "last_change_id")
    )
    version = F.struct(*VERSION_COLUMNS).alias("applied")
    current_versions = target.join(latest_changes, ID, "left_semi").select(
        ID, version, *keep
    )
    is_newer = F.col("applied").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("applied")
    )
    return (
        latest_changes.join(current_versions, ID, "left")
        .filter(is_newer)
        .drop("applied")
    )


class CompanyTable:
    """Raw company records stored at ``path``. Each batch writes only the records it changes.

    Deleted records are kept as tombstones, so a late-arriving older update cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, [ID], lookup=[ID])

    def start(self, records: DataFrame) -> None:
        """Write the initial snapshot that the change log applies to."""
        require_columns(records, [ID, NAME, COUNTRY])
        active_records = records.select(
            ID, NAME, COUNTRY, F.lit(False).alias("is_deleted")
        )
        self._table.replace(with_initial_version(active_records))

    def apply(self, changes: DataFrame) -> None:
        """Merge one batch of changes."""
        with scratch_scope(self._spark):
            self._table.upsert(
                effective_changes(changes, self._table.read(near=changes))
            )

    def read(self) -> DataFrame:
        """Return the active records, each with the id of its last applied change."""
        active_records = self._table.read().filter("NOT is_deleted")
        return active_records.select(ID, NAME, COUNTRY, "last_change_id")
