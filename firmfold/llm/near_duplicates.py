"""Detect and remove near-duplicate documents using ProbMinHash over weighted word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.llm.corpus import DOC_ID, TEXT, row_key, unused_column_name, sanitize_text
from firmfold.llm.hashing.sketches import prob_minhash
from firmfold.llm.similar_texts import SimilarityConfig, cluster_similar_texts
from firmfold.llm.sparse_join import join_sparse
from firmfold.storage.scratch import scratch_scope

NEAR_COPIES = SimilarityConfig(prob_minhash, weighted=True)


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each input row.

    A class is a connected component of documents linked by a probability Jaccard similarity of
    their shingles at or above the threshold, ignoring case and whitespace. Its id is its smallest
    ``doc_id``, and all other members are duplicates. A text shorter than one shingle only matches
    texts with the same words; null, empty and blank texts form one class. Null ids sort last,
    identical rows get the same result, and ties on id are broken by text hash. Other columns are
    not read, and empty input gives empty output.
    """
    return _with_representatives(docs, config).select(
        DOC_ID,
        F.col("leader")[DOC_ID].alias("class_id"),
        (F.col("key") != F.col("leader.key")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Keep exactly one row per class from ``near_duplicate_classes``, preserving all columns."""
    key_col = unused_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, F.struct(*row_key()))
    with scratch_scope(docs.sparkSession) as keep:
        members_df = _with_representatives(docs, config).selectExpr(
            f"key {key_col}", "key = leader.key leads"
        )
        duplicate_keys_df = keep(
            members_df.groupBy(key_col, "leads")
            .count()
            .filter("NOT leads OR count > 1")
        )
        deduped_df = join_sparse(
            keyed_df,
            duplicate_keys_df.select(key_col),
            [key_col],
            "left_anti",
            keys_like=members_df,
        )
        if not (
            tied_keys_df := duplicate_keys_df.filter("leads").select(key_col)
        ).isEmpty():
            tied_rows_df = join_sparse(
                keyed_df, tied_keys_df, [key_col], keys_like=members_df
            )
            deduped_df = deduped_df.unionByName(tied_rows_df.dropDuplicates([key_col]))
    return deduped_df.drop(key_col)


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's id and ``key``, with those of its class representative in ``leader``."""
    keyed_df = docs.select(
        DOC_ID, F.struct(*row_key()).alias("key"), sanitize_text().alias(TEXT)
    )
    members_df = cluster_similar_texts(keyed_df, config)
    representatives_df = members_df.groupBy("component").agg(
        F.min(F.struct("key", DOC_ID)).alias("leader")
    )
    return join_lookup(members_df, representatives_df, ["component"])
