"""Read a directory as a streaming source and start streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted. RocksDB keeps
# that state off-heap, changelog checkpointing keeps each checkpoint proportional to its batch, and
# disabling row count tracking saves one lookup per write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it has run before.

    interval: a trigger interval such as ``"1 minute"``, or None to process available data and stop.

    State store defaults apply to this query only and never override the session's own settings.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
