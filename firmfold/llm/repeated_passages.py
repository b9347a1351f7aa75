"""Deduplicate passages: remove text that appears in an earlier document and keep the rest.

Paragraphs are matched by MinHash banding and verified by exact Jaccard similarity, so near
duplicates are removed too. That misses a passage embedded in a longer paragraph or split across
short ones, so a second pass catches those by exact matching on sliding word windows.

The second pass avoids shuffling every window. Identical windows have the same *minimizer* (minimum
half-window hash), and adjacent windows usually share it. Minimizers are therefore matched first, at
1/13 of the rows, and only windows whose minimizer occurs in multiple texts are compared.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.llm.collisions import find_candidate_collisions, sketch_texts
from firmfold.llm.corpus import (
    ROW_KEY,
    TEXT,
    row_key,
    unused_column_name,
    sanitize_text,
    with_text,
)
from firmfold.llm.hashing.sketches import minhash
from firmfold.llm.hashing.words import HashedWords, split_batches
from firmfold.llm.similar_texts import SimilarityConfig, cluster_similar_texts
from firmfold.llm.sparse_join import join_sparse
from firmfold.storage.scratch import materialize, scratch_scope

SIMILAR_PARAGRAPHS = SimilarityConfig(minhash, weighted=False)

_MAX_WORD_COUNT = 2**31 - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SIMILAR_PARAGRAPHS,
) -> DataFrame:
    """Deduplicate passages in ``text`` and add ``removed_paragraphs`` and ``removed_words`` counts.

    Similar paragraphs (lines) of at least ``min_words`` words are grouped into connected
    components. In each component, only paragraphs from the document with the smallest ``doc_id``
    are kept. Any span of ``min_words`` words that appears in a document with a smaller id is also
    removed, ignoring case and whitespace. Shorter duplicates and those within one id are kept.

    Every row is returned, even if no text is left, and ``n_chars`` is updated to match. Null texts
    and texts without duplicates are unchanged. Null ids sort last, duplicate rows get the same
    result, empty input gives empty output, and existing columns with the added names are replaced.
    """
    if min_words < 2:
        raise ValueError(f"A passage needs at least 2 words, not {min_words}")
    texts = docs.select(*row_key(), sanitize_text().alias(TEXT))
    key_col, cuts_col, result_col = (
        unused_column_name(docs, prefix) for prefix in ("key", "cuts", "result")
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        duplicate_lines = _find_duplicate_paragraphs(texts, min_words, similarity)
        sketches = sketch_texts(
            texts, partial(_distinct_minimizers, min_words), min_words
        )
        cuts = persist_result(
            duplicate_lines.join(
                _find_duplicate_word_spans(texts, sketches, min_words), ROW_KEY, "full"
            )
        )
        docs_with_cuts = join_sparse(
            docs.withColumn(key_col, F.struct(*row_key())),
            cuts.select(
                F.struct(*ROW_KEY).alias(key_col),
                F.struct("lines", "runs").alias(cuts_col),
            ),
            [key_col],
            "left",
            keys_like=sketches.select(F.struct(*ROW_KEY).alias(key_col)),
        )

    remove_udf = F.arrow_udf(_remove_passages_batch, "text string, words bigint")
    processed = docs_with_cuts.withColumn(
        result_col, remove_udf(F.when(F.isnotnull(cuts_col), sanitize_text()), cuts_col)
    )
    counts = {
        "removed_paragraphs": F.coalesce(
            F.array_size(f"{cuts_col}.lines"), F.lit(0)
        ).cast("bigint"),
        "removed_words": F.coalesce(f"{result_col}.words", F.lit(0)),
    }
    deduplicated = with_text(processed, F.coalesce(f"{result_col}.text", TEXT))
    return deduplicated.withColumns(counts).drop(key_col, cuts_col, result_col)


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per affected row, the indices of the ``lines`` duplicated from an earlier row."""
    paragraphs = texts.select(
        *ROW_KEY, F.posexplode(F.split(TEXT, "\n")).alias("line", TEXT)
    )
    with scratch_scope(texts.sparkSession) as persist_result:
        duplicates = _exclude_first_document(
            cluster_similar_texts(paragraphs, similarity, min_words), "component"
        )
        return persist_result(
            duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("lines"))
        )


def _find_duplicate_word_spans(
    texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return, per affected row, the (start, end) word spans found in an earlier row, as ``runs``.

    Exact duplicates of a whole text are removed entirely, so only the first occurrence of each
    text is compared by windows.
    """
    with scratch_scope(texts.sparkSession) as persist_result:
        row_digests = sketches.select(*ROW_KEY, "digest")
        first_occurrences = row_digests.groupBy("digest", "checksum").agg(
            F.min("seniority").alias("seniority")
        )
        collisions_by_text = find_candidate_collisions(sketches).groupBy(
            F.col("node").alias("checksum")
        )
        shared_minimizers = collisions_by_text.agg(
            F.collect_set("key").alias("anchors")
        )
        candidate_keys = materialize(
            first_occurrences.join(shared_minimizers, "checksum").drop("digest")
        )
        candidates = join_sparse(texts, candidate_keys, ROW_KEY, keys_like=row_digests)
        windows = materialize(_hash_candidate_windows(candidates, width))

        duplicate_windows = _exclude_first_document(windows, "window").withColumn(
            "end", F.col("start") + width
        )
        duplicate_texts = _exclude_first_document(row_digests, "digest").select(
            *ROW_KEY, F.lit(0), F.lit(_MAX_WORD_COUNT)
        )
        spans_by_row = (
            duplicate_windows.select(*ROW_KEY, "start", "end")
            .union(duplicate_texts)
            .groupBy(*ROW_KEY)
        )
        return persist_result(
            spans_by_row.agg(F.collect_set(F.struct("start", "end")).alias("runs"))
        )


def _exclude_first_document(df: DataFrame, group_col: str) -> DataFrame:
    """Return the rows whose ``group_col`` value also occurs in an earlier document."""
    first = F.min("seniority").alias("first")
    last = F.max("seniority").alias("last")
    shared_groups = materialize(
        df.groupBy(group_col).agg(first, last).filter("first < last").drop("last")
    )
    return join_lookup(df, shared_groups, [group_col]).filter("seniority > first")


def _compute_minimizers(
    words: HashedWords, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and minimizer of every window.

    The sliding minimum is computed by doubling the range it covers at each step.
    """
    half_width = width // 2
    half_starts = np.arange(max(len(words.hashes) - half_width + 1, 0))
    min_hashes = words.hash_runs(half_starts, half_starts + half_width)
    covered = 1
    hashes_per_window = width - half_width + 1
    while step := min(covered, hashes_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    text_indices, starts = words.windows(width)
    return text_indices, starts, min_hashes[starts].view(np.int64)


def _distinct_minimizers(width: int, words: HashedWords) -> pa.ListArray:
    """Return each text's minimizers with consecutive duplicates removed."""
    text_indices, _, minimizers = _compute_minimizers(words, width)
    is_new = (np.diff(minimizers, prepend=0) != 0) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    return words.list_by_text(text_indices[is_new], minimizers[is_new])


def _hash_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the hash (``window``) and ``start`` of windows whose minimizer is in ``anchors``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT):
            words = HashedWords(batch[TEXT])
            text_indices, starts, minimizers = _compute_minimizers(words, width)
            is_candidate = np.isin(minimizers, batch["anchors"].flatten().to_numpy())
            text_indices, starts = text_indices[is_candidate], starts[is_candidate]
            columns = {name: batch[name].take(text_indices) for name in ROW_KEY}
            columns["window"] = words.hash_runs(starts, starts + width).view(np.int64)
            columns["start"] = (starts - words.starts[text_indices]).astype(np.int32)
            yield pa.record_batch(columns)

    schema = "seniority bigint, checksum bigint, window bigint, start int"
    return texts.mapInArrow(hash_windows, schema)


def _remove_passages_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    results = [
        (
            _remove_passages(
                text.as_py(), cut["lines"].as_py() or (), cut["runs"].values
            )
            if cut.is_valid
            else None
        )
        for text, cut in zip(texts, cuts)
    ]
    return pa.array(results, pa.struct([("text", pa.string()), ("words", pa.int64())]))


def _remove_passages(
    text: str, line_indices: list[int], spans: pa.StructArray | None
) -> tuple[str, int]:
    """Remove the given lines and word spans, returning the text and the number of words removed.

    Of the whitespace before and after a removed passage, the side with more line breaks is kept.
    """
    tokens = re.split(r"(\S+)", text)
    separators = tokens[::2]
    word_count = len(tokens) // 2
    line_starts = np.cumsum([0, *(len(line.split()) for line in text.split("\n"))])
    span_ends = np.zeros(word_count, np.int64)
    if spans is not None:
        np.maximum.at(
            span_ends, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
    keep_mask = np.maximum.accumulate(span_ends) <= np.arange(word_count)
    for line in line_indices:
        keep_mask[line_starts[line] : line_starts[line + 1]] = False

    output_tokens, prev_separator = [], ""
    for start, end in np.flatnonzero(
        np.diff(keep_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        if output_tokens:
            output_tokens.append(
                max(prev_separator, separators[start], key=lambda sep: sep.count("\n"))
            )
        output_tokens += tokens[2 * start + 1 : 2 * end]
        prev_separator = separators[end]
    return "".join(output_tokens), word_count - int(keep_mask.sum())
