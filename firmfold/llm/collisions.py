"""Compute hash keys for texts and find the few keys shared by multiple texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from firmfold.llm.corpus import TEXT, digest
from firmfold.llm.hashing.words import HashedWords, split_batches
from firmfold.storage.scratch import materialize


def sketch_texts(
    df: DataFrame, key_func: Callable[[HashedWords], pa.ListArray], min_words: int = 0
) -> DataFrame:
    """Replace ``text`` with ``node``, ``digest`` and ``keys`` columns and materialize the result.

    ``node`` is a short hash used for partitioning; only ``digest`` uniquely identifies a text. Rows
    with fewer than ``min_words`` words are dropped. For duplicate texts within a batch, only the
    first occurrence has ``keys`` populated.
    """
    texts = df.filter(F.octet_length(TEXT) >= 2 * min_words - 1).withColumns(
        {"node": F.xxhash64(TEXT), "digest": digest(F.col(TEXT))}
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT):
            words = HashedWords(batch[TEXT])
            is_duplicate = np.ones(len(batch), bool)
            is_duplicate[np.unique(batch["node"], return_index=True)[1]] = False
            keys = key_func(words).take(
                pa.array(np.arange(len(batch)), mask=is_duplicate)
            )
            sketched = batch.drop_columns(TEXT).append_column("keys", keys)
            yield sketched.filter(words.counts >= min_words)

    schema = texts.drop(TEXT).schema.toNullable().add("keys", ArrayType(LongType()))
    return materialize(texts.mapInArrow(sketch_batches, schema))


def find_candidate_collisions(sketches: DataFrame) -> DataFrame:
    """Return candidate (``key``, ``node``) collisions from materialized (``node``, ``keys``) rows.

    Every key shared by two or more distinct nodes is returned with all its nodes. Sorting by key
    and node distributes a hot key across as many tasks as needed and lets collisions be detected
    by comparing adjacent rows. Rows at a batch boundary cannot be ruled out and are kept, so
    callers must tolerate a few non-colliding keys and duplicate rows.
    """

    def filter_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch["key"].to_numpy()
            nodes = batch["node"].to_numpy()
            indices = np.flatnonzero(
                np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]
            )
            is_same_key = np.r_[True, keys[indices[1:]] == keys[indices[:-1]], True]
            yield batch.take(indices[is_same_key[:-1] | is_same_key[1:]])

    return (
        sketches.select(F.explode("keys").alias("key"), "node")
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key", "node")
        .mapInArrow(filter_collisions, "key bigint, node bigint")
    )
