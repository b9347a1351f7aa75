"""NumPy encoding of a task's texts, with a cheap upper bound on their pairwise overlap."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# The positions of a text up to this length fit in one bitmask; longer texts are searched by symbol.
MAX_SHORT_LENGTH = 64

# Long pairs are scored in batches whose shorter texts total about this many symbols.
_SYMBOLS_PER_BATCH = 1 << 15

# Number of bins that symbols are hashed into for the overlap bound. Must be a power of two.
_BINS = 32
_MAX_FLAGGED_OCCURRENCES = 4
_RARE_FLAG_FRACTION = 0.02

# Tolerance for comparisons with the overlap bound, which is computed in single precision.
FLOAT32_TOLERANCE = 1e-4

# Selects a subset of the texts, as a slice or an array of indices.
Index = slice | np.ndarray


class Sequences:
    """Texts encoded as sequences of integer symbols, which represent code points or words.

    All symbols are stored in one flat array, and ``owners`` holds the text index of each.
    """

    def __init__(self, num_texts: int, text_idx: np.ndarray, symbols: np.ndarray):
        self.lengths = np.bincount(text_idx, minlength=num_texts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = text_idx
        self._symbols = symbols

    @classmethod
    def of_characters(cls, values: pa.Array) -> "Sequences":
        texts = _as_texts(values)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        return cls(len(texts), _symbol_text_indices(texts), code_points)

    @classmethod
    def of_words(cls, values: pa.Array) -> "Sequences":
        texts = [tuple(text.split()) for text in _as_texts(values)]
        vocabulary = {}
        word_ids = [
            vocabulary.setdefault(word, len(vocabulary))
            for text in texts
            for word in text
        ]
        return cls(
            len(texts), _symbol_text_indices(texts), np.array(word_ids, np.int32)
        )

    def as_bags(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted symbols, and each one's count of prior occurrences in it."""
        keys = np.sort(self.owners << 32 | self._symbols)
        index = np.arange(len(self.owners))
        run_starts = np.maximum.accumulate(index * (np.diff(keys, prepend=-1) != 0))
        return keys.astype(np.int32), index - run_starts

    def without_repeats(self) -> "Sequences":
        symbols, occurrence_idx = self.as_bags()
        first_idx = np.flatnonzero(occurrence_idx == 0)
        return Sequences(len(self.lengths), self.owners[first_idx], symbols[first_idx])

    @cached_property
    def renumbered(self) -> np.ndarray:
        """The symbols as dense ids starting at 1."""
        return np.cumsum(np.bincount(self._symbols) > 0, dtype=np.int32).take(
            self._symbols
        )

    def leading(self, indices: Index, width: int) -> np.ndarray:
        """Return the first ``width`` dense symbol ids of each selected text, padded with 0."""
        rows = self._onward[self.starts[indices], :width]
        rows *= np.arange(width) < self.lengths[indices, None]
        return rows

    @cached_property
    def _onward(self) -> np.ndarray:
        return sliding_window_view(
            np.pad(self.renumbered, (0, MAX_SHORT_LENGTH)), MAX_SHORT_LENGTH
        )

    @cached_property
    def _bin_uses(self) -> np.ndarray:
        cells = self.owners * _BINS + (self._symbols & (_BINS - 1))
        counts = np.bincount(cells, minlength=len(self.lengths) * _BINS)
        return counts.astype(np.int32).reshape(-1, _BINS)

    @cached_property
    def _features(self) -> np.ndarray:
        """Feature vectors whose dot product is an upper bound on two texts' shared symbol count.

        Each flag indicates that a bin occurs in a text at least once, twice and so on. Unflagged
        occurrences add at most the smaller of the two counts, and so at most their geometric mean.
        """
        flags = np.hstack(
            [self._bin_uses > count for count in range(_MAX_FLAGGED_OCCURRENCES)]
        )
        flags = flags[
            :, np.count_nonzero(flags, axis=0) > _RARE_FLAG_FRACTION * len(flags)
        ]
        unflagged = self.lengths - np.count_nonzero(flags, axis=1)
        return np.hstack([flags, np.sqrt(unflagged)[:, None]], dtype=np.float32).copy(
            "C"
        )

    def most_shared(self, rows: Index, columns: Index) -> np.ndarray:
        """Return an upper bound, to float32 precision, on each pair's shared symbol count."""
        bounds = self._features[rows] @ self._features[columns].T

        # Long texts are expensive to score, so use the tighter histogram intersection bound.
        for matrix, left, right in ((bounds, rows, columns), (bounds.T, columns, rows)):
            for i in np.flatnonzero(self.lengths[left] > MAX_SHORT_LENGTH):
                matrix[i] = np.minimum(
                    self._bin_uses[left][i], self._bin_uses[right]
                ).sum(1)
        return bounds

    @cached_property
    def ordered(self) -> np.ndarray:
        """One composite key per symbol occurrence, sorted by text, symbol id and position."""
        positions = np.arange(len(self.owners)) - self.starts[self.owners]
        return np.sort(self.first_key(self.owners, self.renumbered) + positions)

    @cached_property
    def kinds(self) -> int:
        """The vocabulary size of ``renumbered``, including the padding id 0."""
        return int(self.renumbered.max(initial=0)) + 1

    def first_key(self, texts: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        """Return the key in ``ordered`` that each symbol would have at position 0 of its text."""
        return self.starts[texts] * self.kinds + self.lengths[texts] * symbols

    def unfold(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten the selected texts to (index in ``indices``, symbol id, position), key-sorted."""
        lengths = self.lengths[indices]
        rows = np.repeat(np.arange(len(indices)), lengths)
        key_idx = (
            np.arange(len(rows))
            + (self.starts[indices] - np.cumsum(lengths) + lengths)[rows]
        )
        relative_keys = self.ordered[key_idx] - self.first_key(indices, 0)[rows]
        return rows, *np.divmod(relative_keys, lengths[rows])

    def measure(
        self,
        left: np.ndarray,
        right: np.ndarray,
        score_short: Callable,
        score_long: Callable,
    ) -> np.ndarray:
        """Score pairs with a symmetric measure. Pairs with an empty text score 0.

        Both callbacks receive two arrays of text indices, the shorter texts first. ``score_short``
        handles pairs of two short texts, and ``score_long`` handles the rest.
        """
        swap = self.lengths[left] > self.lengths[right]
        shorter = np.where(swap, right, left)
        longer = np.where(swap, left, right)
        min_lengths = self.lengths[shorter]
        is_short = self.lengths[longer] <= MAX_SHORT_LENGTH
        scores = np.zeros(len(left))
        if len(pairs := np.flatnonzero(is_short & (min_lengths > 0))):
            scores[pairs] = score_short(shorter[pairs], longer[pairs])
        if len(pairs := np.flatnonzero(~is_short & (min_lengths > 0))):
            batch_ids = np.cumsum(min_lengths[pairs]) // _SYMBOLS_PER_BATCH
            for batch in np.split(pairs, np.flatnonzero(np.diff(batch_ids)) + 1):
                scores[batch] = score_long(shorter[batch], longer[batch])
        return scores


def _as_texts(values: pa.Array) -> np.ndarray:
    return values.cast(pa.large_string()).fill_null("").to_numpy(zero_copy_only=False)


def _symbol_text_indices(texts: Sequence[Sequence[str]]) -> np.ndarray:
    return np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts))
    )
