"""Detect benchmark contamination, allowing for word substitutions, deletions and insertions.

An item allowed k word edits is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece unchanged. Documents are scanned for pieces by hash, and edit distance
is computed only around each hit, using Myers' bit-parallel algorithm (1999). There are no false
negatives, and the corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.limits import Limit
from firmfold.llm.corpus import TEXT, unused_column_name, sanitize_text
from firmfold.llm.hashing.words import (
    PUNCTUATION_SPLITTER,
    HashedWords,
    split_batches,
    expand_ranges,
)
from firmfold.storage.scratch import materialize

# Maximum bytes of benchmark text per broadcast index. Larger benchmarks need one pass per block.
BENCHMARK_BYTES = Limit("spark.firmfold.llm.benchmarkBytes", 16_000_000)

_LEAK = pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])
_LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int>>"
_BYTES_PER_ITEM = 32
_FILTER_BITS = 22
_HITS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ErrorBudget:
    """Edit distance tolerance for matching a passage to a benchmark item.

    share: maximum fraction of the item's words that may be edited.
    agreeing_words: minimum number of unedited words; items this long or shorter must match exactly.
    min_words: minimum item length; shorter items, such as bare answers, would match by chance.
    """

    share: float = 0.2
    agreeing_words: int = 8
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.share < 1 or min(self.agreeing_words, self.min_words) < 1:
            raise ValueError(
                "An error budget must leave at least one word of an item unedited"
            )

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        max_edits = np.floor(word_counts * self.share + 1e-9).astype(np.int64)
        return np.minimum(max_edits, np.maximum(word_counts - self.agreeing_words, 0))


DEFAULT_BUDGET = ErrorBudget()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, budget: ErrorBudget = DEFAULT_BUDGET
) -> DataFrame:
    """Add a ``leaks`` column with the (``item_id``, ``edits``) of each benchmark item in the text.

    benchmark: DataFrame with ``item_id`` (integer) and ``text`` columns.

    Matching ignores case, punctuation and whitespace. ``edits`` is the minimum word edit distance
    to any passage in the text. Leaks are deduplicated and sorted. Null or empty texts and items
    never match, and either input may be empty. Rows are processed independently, so duplicate rows
    and null ids are preserved. An existing ``leaks`` column is overwritten.
    """
    return _with_leaks(docs, benchmark, budget, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: ErrorBudget = DEFAULT_BUDGET
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving the input columns."""
    leaks_col = unused_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, budget, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is encoded as two bitmasks marking the rows with positive
    and negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << len(pattern) - 1
    vert_pos, vert_neg = all_rows, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row) - bool(horiz_neg & last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows
        vert_neg = horiz_pos << 1 & diag_zero & all_rows
        if distance < min_distance and not (min_distance := distance):
            break
    return min_distance


class PieceIndex:
    """Index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, budget: ErrorBudget):
        words = HashedWords(items[TEXT].combine_chunks(), PUNCTUATION_SPLITTER)
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._starts = words.starts
        self._lengths = words.counts
        self._edits = budget.edits(words.counts)

        piece_counts = np.where(words.counts >= budget.min_words, self._edits + 1, 0)
        item, piece = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        start, end = (
            words.counts[item] * i // piece_counts[item] for i in (piece, piece + 1)
        )
        hashes = words.hash_runs(words.starts[item] + start, words.starts[item] + end)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._offsets = start[order]
        self._widths = np.unique(end - start)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[hashes >> (64 - _FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """Return, for each text, the id and minimum edit distance of every item within budget.

        Each item word missing from a span costs an edit. This lower bound prunes most false hits.
        """
        words = HashedWords(texts, PUNCTUATION_SPLITTER)
        matches: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for hits in self._hits(words):
            for text, item, start, end in self._stretches(words, hits):
                if best := matches[text].get(item, self._edits[item] + 1):
                    pattern = self._words[self._starts[item] :][
                        : self._lengths[item]
                    ].tolist()
                    span = words.hashes[start:end].tolist()
                    num_missing = len(set(pattern).difference(span))
                    if (
                        num_missing < best
                        and (edits := substring_edit_distance(pattern, span)) < best
                    ):
                        matches[text][item] = edits
        return [
            [(self._ids[item], edits) for item, edits in row.items()] for row in matches
        ]

    def _equal_pieces(self, words: HashedWords, width: int) -> np.ndarray:
        """Return (text index, start, first piece, piece count) for each window matching a piece."""
        text_indices, starts = words.windows(width)
        hashes = words.hash_runs(starts, starts + width)
        candidates = np.flatnonzero(self._may_hold[hashes >> (64 - _FILTER_BITS)])
        first = np.searchsorted(self._hashes, hashes[candidates])
        count = np.searchsorted(self._hashes, hashes[candidates], "right") - first
        return np.stack([text_indices[candidates], starts[candidates], first, count])[
            :, count > 0
        ]

    def _hits(self, words: HashedWords) -> Iterator[np.ndarray]:
        """Yield (text index, item index, item start assuming no edits) for each matched piece.

        One window matches every item that shares a prompt, so hits are expanded in batches.
        """
        by_width = (self._equal_pieces(words, width) for width in self._widths)
        windows = np.concatenate([np.empty((4, 0), np.int64), *by_width], axis=1)
        if not windows.size:
            return
        windows = windows[:, np.argsort(windows[1])]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(windows[3]) // _HITS_PER_BATCH)) + 1
        )
        for text_indices, starts, first, count in np.split(
            windows, split_points, axis=1
        ):
            hit, piece = expand_ranges(first, count)
            yield np.stack(
                [
                    text_indices[hit],
                    self._items[piece],
                    starts[hit] - self._offsets[piece],
                ]
            )

    def _stretches(self, words: HashedWords, hits: np.ndarray) -> list[list[int]]:
        """Return the (text, item, start, end) word spans around the hits, merging overlaps."""
        text, item, item_start = hits[:, np.lexsort(hits[::-1])]
        start = np.maximum(item_start - self._edits[item], words.starts[text])
        end = np.minimum(
            item_start + self._lengths[item] + self._edits[item], words.ends[text]
        )
        is_boundary = (
            (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        )
        is_first = np.r_[True, is_boundary]
        is_last = np.r_[is_boundary, True]
        return np.stack(
            [text[is_first], item[is_first], start[is_first], end[is_last]], axis=1
        ).tolist()


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, budget: ErrorBudget, output_col: str
) -> DataFrame:
    for block_index, items in enumerate(_blocks(benchmark)):
        leaks = _detect_leaks(PieceIndex(items, budget))
        if block_index:
            docs = materialize(docs)
            leaks = F.concat(output_col, leaks)
        docs = docs.withColumn(output_col, F.sort_array(F.array_distinct(leaks)))
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Bisect the distinct items by hash until each block fits the byte limit or has one item."""
    max_bytes = BENCHMARK_BYTES.of(benchmark.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias(TEXT)
    ).distinct()
    pending = [(items, 0)]
    while pending:
        block, depth = pending.pop()
        count, size = block.agg(
            F.count("*"), F.sum(F.octet_length(TEXT) + _BYTES_PER_ITEM)
        ).first()
        if count <= 1 or size <= max_bytes:
            yield block.toArrow()
        else:
            is_left = F.xxhash64(F.lit(depth), "item_id", TEXT) < 0
            pending += [
                (block.filter(is_left), depth + 1),
                (block.filter(~is_left), depth + 1),
            ]


def _detect_leaks(index: PieceIndex) -> Column:
    """Build the leaks column. Spark broadcasts the index as part of the UDF closure."""

    def match_batch(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({TEXT: texts})], TEXT)
        matches = [
            text_leaks for batch in batches for text_leaks in index.leaks(batch[TEXT])
        ]
        return pa.array(matches, pa.list_(_LEAK))

    return F.arrow_udf(match_batch, _LEAKS_SCHEMA)(sanitize_text())
