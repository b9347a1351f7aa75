"""Bit-parallel Jaro matching over the cross product of two groups of strings.

A bit plane has one row per string in ``a`` and one bit per string in ``b``. Each matching step is
a few bitwise operations on these planes, processing 64 pairs per machine word.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np


class JaroGrid:
    """Jaro matching for all pairs from ``a`` and ``b``; ``matches`` is the match count matrix.

    a, b: one row of positive symbol IDs per string, zero-padded to a width between 1 and 255.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self._holders, self._symbols = _holders(a, b)
        shape = (*self._symbols.shape, self._holders.shape[-1])
        self._free = _allocate_aligned(shape)
        self._spare = _allocate_aligned(shape)
        self._free.fill(~np.uint64(0))
        radii = [
            np.maximum(np.count_nonzero(texts, axis=1) // 2 - 1, 0) for texts in (a, b)
        ]
        max_radius = int(max(map(np.max, radii)))
        positions = range(min(b.shape[1], a.shape[1] + max_radius))
        self._windows = [
            slice(max(pos - max_radius, 0), pos + max_radius + 1) for pos in positions
        ]
        self._matched = list(self._match(*radii))
        self.matches = _sum_bit_planes(self._matched, len(b))

    def out_of_order(self) -> np.ndarray:
        """Return the number of out-of-order matches for each pair."""
        return self.matches - _sum_bit_planes(self._in_order(), self.matches.shape[1])

    def _match(self, radii_a: np.ndarray, radii_b: np.ndarray) -> Iterator[np.ndarray]:
        """For each position in ``b``, yield the pairs with an unmatched equal symbol in range."""
        min_radius, max_radius = (
            int(max(agg(radii_a), agg(radii_b))) for agg in (np.min, np.max)
        )
        in_window = {
            distance: -np.uint64(radii_a >= distance)[:, None]
            | _pack_bits(radii_b >= distance)
            for distance in range(min_radius + 1, max_radius + 1)
        }
        pending = _allocate_aligned(self._free.shape[1:])
        for pos, window in enumerate(self._windows):
            candidates = self._equal(pos)
            unmatched = self._free[window]
            candidates &= unmatched
            for offset in range(len(candidates)):
                if (distance := abs(window.start + offset - pos)) > min_radius:
                    candidates[offset] &= in_window[distance]
            pending.fill(~np.uint64(0))
            for candidate in candidates:
                candidate &= pending
                pending ^= candidate
            unmatched ^= candidates
            yield ~pending

    def _in_order(self) -> Iterator[np.ndarray]:
        """Yield bit planes marking pairs whose k-th matched symbols are equal.

        The k-th matches of two strings also lie within the match window of each other.
        """
        matched_a = list(np.invert(self._free, out=_allocate_aligned(self._free.shape)))
        next_match, pending = _allocate_aligned((2, *self._free.shape[1:]))
        for pos, window in enumerate(self._windows):
            equal_planes, pending[:] = self._equal(pos), self._matched[pos]
            for remaining, equal in zip(matched_a[window], equal_planes):
                np.bitwise_and(remaining, pending, next_match)
                pending ^= next_match
                remaining ^= next_match
                equal &= next_match
            yield np.bitwise_or.reduce(equal_planes)

    def _equal(self, pos: int) -> np.ndarray:
        """Return one plane per window position in ``a``, set where it equals ``b`` at ``pos``."""
        symbols = self._symbols[self._windows[pos]]
        return self._holders[pos].take(
            symbols, 0, self._spare[: len(symbols)], mode="clip"
        )


def _holders(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap index of ``b`` by position and symbol, and the symbols of ``a`` by position.

    Symbols are re-encoded so that padding and all symbols absent from ``b`` map to one empty row.
    """
    rows, positions = np.nonzero(b)
    is_used = np.bincount(b[rows, positions], minlength=a.max() + 1) > 0
    symbol_ids = np.cumsum(is_used) * is_used
    bitmaps = np.zeros((b.shape[1], symbol_ids.max() + 1, -(-len(b) // 64)), np.uint64)
    word_indices = positions, symbol_ids[b[rows, positions]], rows // 64
    bits = 1 << (rows & 63).astype(np.uint64)
    np.add.at(
        bitmaps.reshape(-1), np.ravel_multi_index(word_indices, bitmaps.shape), bits
    )
    return bitmaps, symbol_ids.take(a.T)


def _allocate_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized uint64 array, cache-line aligned for faster SIMD operations."""
    buffer = np.empty(math.prod(shape) + 8, np.uint64)
    start = -buffer.ctypes.data % 64 // 8
    return buffer[start : start - 8].reshape(shape)


def _sum_bit_planes(planes: Iterable[np.ndarray], num_columns: int) -> np.ndarray:
    """Count each pair's set bits across planes, using a bit-sliced ripple-carry counter."""
    digits = []
    for count, carry in enumerate(planes, 1):
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        if count.bit_length() > len(digits):
            digits.append(carry)
    unpacked = (
        np.unpackbits(d.view(np.uint8), 1, num_columns, bitorder="little")
        for d in digits
    )
    return sum(bits * (1 << i) for i, bits in enumerate(unpacked))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.append(flags, np.zeros(-len(flags) % 64, bool))
    return np.packbits(padded, bitorder="little").view(np.uint64)
