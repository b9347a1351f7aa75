"""The Fellegi-Sunter model, which derives match weights and probabilities from comparison levels."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from firmfold.settings import Comparison, Pattern, all_patterns, validate_threshold


@dataclass(frozen=True)
class Model:
    """Level probabilities by comparison name, each indexed by gamma.

    m: probability of each level for two records of the same company.
    u: probability of each level for two unrelated records.
    prior: probability that two random records refer to the same company.
    """

    m: Mapping[str, Sequence[float]]
    u: Mapping[str, Sequence[float]]
    prior: float = 0.01

    def __post_init__(self):
        if {name: len(m) for name, m in self.m.items()} != {
            n: len(u) for n, u in self.u.items()
        }:
            raise ValueError("m and u must describe the same comparisons and levels")
        if any(min(self.m[name]) < 0 or min(self.u[name]) <= 0 for name in self.m):
            raise ValueError("Every u must be positive and no m may be negative")
        if not 0 < self.prior < 1:
            raise ValueError(
                f"The prior must lie strictly between 0 and 1, not {self.prior}"
            )

    def bayes_factors(self, comparison: Comparison) -> list[float]:
        """Return the Bayes factor (m/u) of each level, indexed by gamma."""
        if len(self.m.get(comparison.name, ())) != len(comparison.levels):
            raise ValueError(
                f"The model does not describe the levels of {comparison.name!r}"
            )
        return [m / u for m, u in zip(self.m[comparison.name], self.u[comparison.name])]

    def weights(self, comparisons: Sequence[Comparison]) -> dict[Pattern, float]:
        """Return the match weight (log2 odds) of every pattern, in ascending pattern order."""
        factors = [self.bayes_factors(comparison) for comparison in comparisons]
        weights = {}
        for pattern in all_patterns(comparisons):
            pattern_factors = (
                level_factors[gamma] for level_factors, gamma in zip(factors, pattern)
            )
            odds = math.prod(pattern_factors, start=self.prior / (1 - self.prior))
            weights[pattern] = math.log2(odds) if odds > 0 else -math.inf
        return weights

    def probabilities(self, comparisons: Sequence[Comparison]) -> dict[Pattern, float]:
        """Return the match probability of every pattern, in ascending pattern order."""
        return {
            pattern: 1 / (1 + 2**-weight) if weight > -1000 else 0.0
            for pattern, weight in self.weights(comparisons).items()
        }

    def passing(
        self, comparisons: Sequence[Comparison], threshold: float
    ) -> dict[Pattern, float]:
        """Return the match probabilities that are at least ``threshold``, keyed by pattern."""
        validate_threshold(threshold)
        return {
            pattern: probability
            for pattern, probability in self.probabilities(comparisons).items()
            if probability >= threshold
        }


# Manually chosen parameters for the default comparisons. At a threshold of 0.5 they link names
# in the same country that are equal or have a Jaro-Winkler similarity of at least 0.9.
HAND_SET_MODEL = Model(
    m={"name": (0.01, *[0.04 / 6] * 6, 0.95), "country": (0.1, 0.9)},
    u={
        "name": (0.9207, 0.03, 0.02, 0.015, 0.01, 0.004, 0.0002, 0.0001),
        "country": (0.98, 0.02),
    },
)
