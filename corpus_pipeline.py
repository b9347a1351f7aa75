"""Pipeline that builds a shuffled training mix from raw documents.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve the input schema. Null and empty texts are treated as clean and pass
the filters, though deduplication keeps only one of them. Identical rows are handled like any other
duplicates, extra columns are passed through, and empty input produces empty output.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from firmfold import llm
from firmfold.llm.queries import train_lexicon_from_labels, build_weighted_plan
from firmfold.sources.tables import read_table
from firmfold.storage.scratch import name_local_folder, scratch_scope

name_local_folder(tempfile.gettempdir())


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on the labels."""
    return llm.drop_toxic(docs, train_lexicon_from_labels(docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return llm.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or lightly edited."""
    return llm.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    return llm.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each source to its target; add or overwrite ``epoch``, ``shard`` and ``position``."""
    return llm.draw_mix(docs, build_weighted_plan(llm.document_sizes(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the materialized mix.

    Each stage's output is written as Parquet to the shared checkpoint directory and read by the
    next stage. Each intermediate table is deleted as soon as the next one is complete.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, data_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with scratch_scope(spark) as materialize:
            return materialize(stage(spark, run_stages(upstream_stages), data_dir))

    return run_stages(STAGES)
