"""Read the company tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Streaming sources need explicit schemas because their input files may not exist yet.
MENTION_SCHEMA = (
    "mention_id bigint, tv_name_regulatized string, tv_country_code string, source_system string, "
    "document_ref string, seen_at timestamp, received_at timestamp"
)
PAIR_SCORE_SCHEMA = "unique_id_l bigint, unique_id_r bigint, match_probability double, scored_at timestamp"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
