"""MinHash and ProbMinHash signatures, and LSH banding to derive join keys from them."""

import math
from dataclasses import dataclass

import numpy as np

from firmfold.llm.hashing.shingles import ShingleSets
from firmfold.llm.hashing.words import GOLDEN_GAMMA, mix64

_SLOT_BITS = 24


@dataclass(frozen=True)
class Bands:
    """LSH banding: texts collide if all ``rows`` signature values match in any of ``count`` bands."""

    count: int
    rows: int

    @property
    def signature_size(self) -> int:
        return self.count * self.rows

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.count

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per text and band."""
        keys = np.arange(self.count, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(
                keys * np.uint64(GOLDEN_GAMMA) + signatures[:, row :: self.rows]
            )
        return keys.view(np.int64)


def tune_bands(
    threshold: float, max_false_negative_rate: float, max_hashes: int
) -> Bands:
    """Return the most selective banding that meets the false negative limit at the threshold."""
    if not (0 < threshold <= 1 and 0 < max_false_negative_rate < 1):
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1"
        )
    if threshold == 1:
        return Bands(1, max_hashes)
    for rows in range(max_hashes, 0, -1):
        if (
            Bands(max_hashes // rows, rows).miss_chance(threshold)
            <= max_false_negative_rate
        ):
            min_bands = math.log(max_false_negative_rate) / math.log1p(
                -(threshold**rows)
            )
            return Bands(math.ceil(min_bands), rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach that recall at a similarity of {threshold}"
    )


def minhash(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute MinHash signatures over ``size`` permutations to estimate Jaccard similarity."""
    hashes = mix64(sets.hashes)
    multipliers = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = [
        np.minimum.reduceat(hashes * m, sets.offsets[:-1]) for m in multipliers
    ]
    return np.stack(min_hashes, axis=1)


def prob_minhash(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute signatures that estimate probability Jaccard similarity (Ertl, "ProbMinHash", 2020).

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a
    random slot, and each slot keeps the shingle that arrives first. A shingle is dropped once its
    arrival time exceeds that of every slot for its text, which in a long text takes one arrival.
    """
    min_times = np.full(len(sets) * size, np.inf)
    signatures = np.zeros(len(sets) * size, np.uint64)
    text_indices = sets.owners
    shingles = sets.hashes
    rates = sets.weights
    last_times = np.zeros(len(shingles))
    num_arrivals = 0
    while len(shingles):
        arrivals = (
            np.arange(
                num_arrivals, num_arrivals + max(1, num_arrivals // 2), dtype=np.uint64
            )
            + 1
        )
        bits = mix64(arrivals[:, None] * np.uint64(GOLDEN_GAMMA) + shingles)
        uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2.0 ** (64 - _SLOT_BITS)
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        slots = text_indices * size + (
            (bits.view(np.int64) & (2**_SLOT_BITS - 1)) * size >> _SLOT_BITS
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.nonzero(times == min_times[slots])
        signatures[slots[min_indices]] = shingles[min_indices[1]]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        shingles = shingles[active]
        rates = rates[active]
        last_times = times[-1, active]
        num_arrivals = num_arrivals + len(arrivals)
    return signatures.reshape(-1, size)
