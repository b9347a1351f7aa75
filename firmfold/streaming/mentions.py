"""Streaming jobs for company mentions.

No job uses a watermark, so late rows are always included and duplicates are detected however late
they arrive. Each job takes a stream from ``read_parquet_stream`` and the same ``checkpoint`` and
``interval`` arguments as ``start``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmfold.columns import COUNTRY, ID, MENTION_ID, NAME, PROBABILITY
from firmfold.functions.arithmetic import safe_divide
from firmfold.functions.text import null_to_empty
from firmfold.model import Model
from firmfold.operators.cleaning import (
    clean,
    distinct_spellings,
    is_usable,
    rejected_rows,
)
from firmfold.operators.scoring import match_to_known, matching_columns
from firmfold.settings import DEFAULT_THRESHOLD, Settings
from firmfold.storage.scratch import materialize, scratch_scope
from firmfold.storage.stores import KeyedTable, StageStore
from firmfold.streaming.feeds import start

LATENESS_THRESHOLD = timedelta(hours=24)


def start_cleaning(
    mentions_df: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each mention exactly once: cleaned to ``output_dir`` or raw to ``quarantine_dir``."""
    sinks = {
        "kept": (clean(mentions_df).drop("received_at"), output_dir),
        "rejected": (rejected_rows(mentions_df), quarantine_dir),
    }
    return [
        start(
            mentions_df.sparkSession,
            df.dropDuplicates([MENTION_ID])
            .writeStream.format("parquet")
            .option("path", path),
            f"{checkpoint}/{name}",
            interval,
        )
        for name, (df, path) in sinks.items()
    ]


def name_registry_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table that ``start_name_registry`` maintains in ``table_dir``."""
    return KeyedTable(spark, table_dir, [NAME, COUNTRY])


def start_name_registry(
    mentions_df: DataFrame, table_dir: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mention count and first and last seen times per cleaned name and country."""
    latest_mention = F.max(F.struct("received_at", MENTION_ID, "raw_name"))
    name_stats_df = (
        clean(mentions_df.withColumn("raw_name", F.col(NAME)))
        .select(MENTION_ID, NAME, COUNTRY, "raw_name", "seen_at", "received_at")
        .dropDuplicates([MENTION_ID])
        .groupBy(NAME, COUNTRY)
        .agg(
            F.count("*").alias("mentions"),
            F.min(MENTION_ID).alias("first_mention_id"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            latest_mention["raw_name"].alias("latest_raw_name"),
        )
    )
    registry = name_registry_table(mentions_df.sparkSession, table_dir)
    return _upsert_totals(name_stats_df, registry, checkpoint, interval)


def daily_quality_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table that ``start_daily_quality`` maintains in ``table_dir``."""
    return KeyedTable(spark, table_dir, ["seen_day", "source_system"])


def start_daily_quality(
    mentions_df: DataFrame, table_dir: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain total, rejected and late mention counts per UTC day and source system."""
    epoch_days = (
        F.unix_seconds(F.coalesce("seen_at", "received_at"))
        / timedelta(days=1).total_seconds()
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("seen_at")
    utc_day = F.date_from_unix_date(F.floor(epoch_days).cast("int"))
    metrics_df = (
        mentions_df.select(
            MENTION_ID,
            utc_day.alias("seen_day"),
            null_to_empty("source_system").alias("source_system"),
            (~is_usable()).alias("is_rejected"),
            (delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)).alias(
                "is_late"
            ),
        )
        .dropDuplicates([MENTION_ID])
        .groupBy("seen_day", "source_system")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("is_rejected").alias("rejected"),
            F.count_if("is_late").alias("late"),
        )
        .withColumn("reject_rate", safe_divide("rejected", "mentions"))
    )
    return _upsert_totals(
        metrics_df,
        daily_quality_table(mentions_df.sparkSession, table_dir),
        checkpoint,
        interval,
    )


def read_mention_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the match results that ``start_matching`` has appended to ``output_dir``."""
    return StageStore(spark, output_dir).read_all()


def start_matching(
    mentions_df: DataFrame,
    records_df: DataFrame,
    model: Model,
    settings: Settings,
    output_dir: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid mention's best match in the cleaned ``records_df``, or nulls if unmatched.

    Each distinct spelling is matched once per batch. Results are committed under the batch ID, so
    replaying a batch after a restart does not produce duplicates.
    """
    spark = mentions_df.sparkSession
    columns = matching_columns(records_df, settings)
    reference_df = materialize(distinct_spellings(records_df, columns))
    store = StageStore(spark, output_dir)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            incoming_df = materialize(batch_df.withColumnRenamed(MENTION_ID, ID))
            matches_df = match_to_known(
                incoming_df, reference_df, model, settings, threshold
            ).select(
                F.col(ID).alias(MENTION_ID),
                F.col("best_id").alias(ID),
                *(comparison.gamma_column for comparison in settings.comparisons),
                PROBABILITY,
            )
            store.commit(f"batch-{batch_id:010d}", matches_df)

    deduplicated_df = clean(mentions_df.select(MENTION_ID, *columns)).dropDuplicates(
        [MENTION_ID]
    )
    return start(
        spark,
        deduplicated_df.writeStream.foreachBatch(match_batch),
        checkpoint,
        interval,
    )


def _upsert_totals(
    totals_df: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Upsert each batch's updated aggregates. They are running totals, so this is idempotent."""
    writer = totals_df.writeStream.foreachBatch(lambda df, _: table.upsert(df))
    return start(
        totals_df.sparkSession, writer.outputMode("update"), checkpoint, interval
    )
