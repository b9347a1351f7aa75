"""Tokenize a batch of texts into lowercase words and hash any word n-gram in constant time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 2_048


@dataclass(frozen=True)
class WordSplitter:
    """Tokenizer rules: split on ASCII ``separators`` after ``rewrites`` map other breaks to spaces."""

    separators: str
    rewrites: tuple[tuple[str, str], ...]


_ASCII = [chr(code) for code in range(128)]

# Uses the same word boundaries as ``str.split``.
WHITESPACE_SPLITTER = WordSplitter(
    "".join(filter(str.isspace, _ASCII)),
    ((r"[^\x00-\x7F\P{Z}]|\x{85}", " "),),
)

# Words are alphanumeric sequences. Scripts written without spaces are tokenized by character.
PUNCTUATION_SPLITTER = WordSplitter(
    "".join(char for char in _ASCII if not char.isalnum()),
    (
        (r"[^\x00-\x7F\pL\pN\pM]", " "),
        (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])", r" \1 "),
    ),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHasher:
    """Polynomial hash using prefix sums. Equal subarrays hash equally at any offset in any array."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(GOLDEN_GAMMA, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        normalized = (
            (self._sums[ends] - self._sums[starts])
            * self._to_end[starts]
            * self._from_end
        )
        return mix64(normalized + (ends - starts).astype(np.uint64))


class HashedWords:
    """Word hashes for a batch of non-null texts, stored in one flat array."""

    def __init__(self, texts: pa.Array, splitter: WordSplitter = WHITESPACE_SPLITTER):
        for pattern, replacement in splitter.rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        text_ends = np.cumsum(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[
            : text_ends.max(initial=0)
        ]
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(splitter.separators.encode())] = False
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))

        self.hashes = RollingHasher(data)(boundaries[::2], boundaries[1::2])
        self.ends = np.searchsorted(boundaries[::2], text_ends)
        self.counts = np.diff(self.ends, prepend=0)
        self.starts = self.ends - self.counts
        self.hash_runs = RollingHasher(self.hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``width``-word window within a text."""
        return expand_ranges(self.starts, np.maximum(self.counts - width + 1, 0))

    def list_by_text(
        self, text_indices: np.ndarray, hashes: np.ndarray
    ) -> pa.ListArray:
        """Group hashes into one list per text. The input must be sorted by text index."""
        offsets = np.searchsorted(text_indices, np.arange(len(self.counts) + 1))
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of (range index, value)."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB of text, or one longer text, to bound memory use."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), _SLICE_BYTES // _SLICE_ROWS
        )
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
