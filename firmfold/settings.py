"""Record linkage settings: blocking rules, comparison levels and training limits."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from firmfold.columns import COUNTRY, NAME

# Supported similarity measures, mapped to the display names used in level labels.
MEASURES = {
    "jaro_winkler": "Jaro-Winkler",
    "jaccard_chars": "Jaccard",
    "jaccard_tokens": "Word Jaccard",
}
EXACT = "exact"

# Matches if either value is a prefix of the other.
CONTINUES = "continues"

# A comparison vector: one level number (gamma) per comparison, in comparison order.
Pattern = tuple[int, ...]

_PREFIX_KEY = re.compile(r"substr\((\w+), ?1, ?(\d+)\)")


@dataclass(frozen=True)
class BlockingRule:
    """A rule for generating candidate pairs. A pair must satisfy every specified constraint.

    keys: per-record SQL expressions whose values must be equal and non-null for both records.
    max_edits: the maximum edit distance between the names.
    condition: an SQL predicate on the ``_l`` and ``_r`` columns; either pair order may satisfy it.
    overlap: a per-record SQL array expression; the two arrays must share an element.
    """

    keys: tuple[str, ...] = ()
    max_edits: int | None = None
    condition: str | None = None
    overlap: str | None = None

    def __post_init__(self):
        if self.max_edits is not None and self.max_edits < 0:
            raise ValueError(
                f"The edit limit must not be negative, not {self.max_edits}"
            )
        if not self.join_keys and self.max_edits is None:
            raise ValueError(
                "A blocking rule needs an equality between its two sides, an overlap or an edit "
                f"limit, or it would compare all records with each other: {self.condition!r}"
            )

    @property
    def join_keys(self) -> tuple[str, ...]:
        """The blocking keys, plus a key that explodes the ``overlap`` array if one is set."""
        overlap_keys = (
            (f"explode(array_distinct({self.overlap}))",) if self.overlap else ()
        )
        return self.keys + overlap_keys

    @property
    def keys_only(self) -> bool:
        return self.max_edits is None and not self.condition and not self.overlap

    def covers(self, other: "BlockingRule") -> bool:
        """Return whether this rule is guaranteed to generate every candidate pair of ``other``."""
        implied = (
            any(_is_implied_by(key, other_key) for other_key in other.keys)
            for key in self.keys
        )
        return self == other or (self.keys_only and all(implied))


def _is_implied_by(key: str, other_key: str) -> bool:
    """Return whether equality on ``other_key`` implies it on ``key``, e.g. a shorter prefix."""
    key_match = _PREFIX_KEY.fullmatch(key)
    other_match = _PREFIX_KEY.fullmatch(other_key)
    if key_match and other_match:
        return key_match[1] == other_match[1] and int(key_match[2]) <= int(
            other_match[2]
        )
    return key == other_key


def prefix_rule(length: int, same_country: bool = True) -> BlockingRule:
    """Block on the first ``length`` code points of the name and, optionally, on country."""
    prefix = f"substr({NAME}, 1, {length})"
    return BlockingRule((prefix, COUNTRY) if same_country else (prefix,))


def edit_rule(max_edits: int) -> BlockingRule:
    """Block on country and a name edit distance of at most ``max_edits``."""
    return BlockingRule((COUNTRY,), max_edits=max_edits)


def minhash_rule(num_hashes: int = 12, num_bands: int = 32) -> BlockingRule:
    """Block on country and at least one shared name bucket from ``minhash_buckets``.

    With the defaults, names with a character multiset similarity of 0.85 almost always collide,
    while unrelated names (similarity around 0.4) collide about once in a thousand pairs.
    """
    return BlockingRule(
        (COUNTRY,), overlap=f"minhash_buckets({NAME}, {num_hashes}, {num_bands})"
    )


COUNTRY_RULE = BlockingRule((COUNTRY,))


@dataclass(frozen=True)
class Level:
    """A comparison level: one degree of agreement between two values.

    A level matches if its ``measure`` is at least ``cutoff``, or if its SQL ``condition`` on the
    ``_l`` and ``_r`` columns is true in either pair order. With neither set, it is the catch-all.
    ``m`` is the initial probability of this level given a true match. The measure applies to the
    comparison's column unless the level overrides it with ``column``.
    """

    label: str
    measure: str | None = None
    cutoff: float = 1.0
    condition: str | None = None
    m: float | None = None
    column: str | None = None

    def __post_init__(self):
        if self.measure not in (None, EXACT, CONTINUES, *MEASURES):
            raise ValueError(
                f"Level {self.label!r} uses the unknown measure {self.measure!r}"
            )
        if self.measure and self.condition:
            raise ValueError(f"Level {self.label!r} has both a measure and a condition")
        if not 0 < self.cutoff <= 1:
            raise ValueError(
                f"Level {self.label!r} needs a cut-off above 0 and at most 1"
            )
        if self.m is not None and not 0 < self.m <= 1:
            raise ValueError(f"Level {self.label!r} needs an m above 0 and at most 1")

    @property
    def catches_all(self) -> bool:
        return self.measure is None and self.condition is None


@dataclass(frozen=True)
class Comparison:
    """Comparison levels for one column, strongest first. A pair gets the first matching level."""

    name: str
    column: str
    levels: tuple[Level, ...]

    def __post_init__(self):
        if not (self.name.isascii() and f"gamma_{self.name}".isidentifier()):
            raise ValueError(
                f"Comparison names may hold letters, digits and _ only: {self.name!r}"
            )
        catch_all_flags = [level.catches_all for level in self.levels]
        if (
            len(catch_all_flags) < 2
            or any(catch_all_flags[:-1])
            or not catch_all_flags[-1]
        ):
            raise ValueError(
                f"Comparison {self.name!r} needs one or more conditions and then a catch-all level"
            )

    @property
    def gamma_column(self) -> str:
        return f"gamma_{self.name}"

    @property
    def is_equality(self) -> bool:
        """Whether the only levels are an exact match and the catch-all."""
        return [level.measure for level in self.levels] == [EXACT, None]

    @property
    def numbered_levels(self) -> list[tuple[int, Level]]:
        """The ``(gamma, level)`` pairs, strongest first, excluding the catch-all."""
        return list(zip(range(len(self.levels) - 1, 0, -1), self.levels))

    @property
    def labels(self) -> list[str]:
        """The level labels, indexed by gamma."""
        return [level.label for level in reversed(self.levels)]

    @property
    def starting_m(self) -> tuple[float, ...]:
        """The initial m probabilities, indexed by gamma.

        The remaining probability mass is split evenly across levels without an m. If no level has
        one, the strongest level starts at 0.95.
        """
        configured_m = [level.m for level in reversed(self.levels)]
        if not any(configured_m):
            configured_m[-1] = 0.95
        remaining_mass = 1 - sum(m or 0 for m in configured_m)
        if None in configured_m and remaining_mass <= 0:
            raise ValueError(
                f"The m values of {self.name!r} leave nothing for its other levels"
            )
        values = [m or remaining_mass / configured_m.count(None) for m in configured_m]
        return tuple(value / sum(values) for value in values)


def name_comparison(
    jaro_winkler: Sequence[float] = (0.9, 0.85, 0.75),
    jaccard: Sequence[float] = (0.9, 0.8, 0.7),
    jaccard_measure: str = "jaccard_chars",
    name: str = "name",
) -> Comparison:
    """Build a name comparison with exact, Jaro-Winkler, Jaccard and catch-all levels, in order."""
    fuzzy_levels = [
        Level(f"{MEASURES[measure]} >= {cutoff}", measure, cutoff)
        for measure, cutoffs in (
            ("jaro_winkler", jaro_winkler),
            (jaccard_measure, jaccard),
        )
        for cutoff in sorted(cutoffs, reverse=True)
    ]
    levels = (
        Level("Exact match", EXACT, m=0.95),
        *fuzzy_levels,
        Level("All other comparisons", m=0.01),
    )
    return Comparison(name, NAME, levels)


NAME_COMPARISON = name_comparison()
COUNTRY_COMPARISON = Comparison(
    "country",
    COUNTRY,
    (Level("Exact match", EXACT, m=0.9), Level("Different country", m=0.1)),
)
DEFAULT_COMPARISONS = (NAME_COMPARISON, COUNTRY_COMPARISON)
DEFAULT_RULES = (prefix_rule(2), prefix_rule(3), COUNTRY_RULE)
DEFAULT_THRESHOLD = 0.5
DEFAULT_TRAINING_SAMPLE = 100_000
SUGGESTED_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class Settings:
    """Linkage configuration, excluding the trained probabilities and the match threshold.

    prior: the probability that two random records refer to the same company.
    em_convergence, max_iterations: training stops once every parameter changes by less than this
        tolerance, or after this many iterations.
    training_sample: the default number of records used to estimate m; 0 means all.
    retain_matching_columns: include the compared values of both sides in scored pairs.
    retain_bayes_factors: include each comparison's m/u in scored pairs as ``bf_<comparison>``.
    """

    blocking_rules: tuple[BlockingRule, ...] = DEFAULT_RULES
    comparisons: tuple[Comparison, ...] = DEFAULT_COMPARISONS
    prior: float = 0.01
    em_convergence: float = 0.0001
    max_iterations: int = 50
    training_sample: int | None = None
    retain_matching_columns: bool = True
    retain_bayes_factors: bool = False

    def __post_init__(self):
        if not self.blocking_rules or not self.comparisons:
            raise ValueError(
                "Settings need at least one blocking rule and one comparison"
            )
        names = [comparison.name for comparison in self.comparisons]
        if len(set(names)) < len(names):
            raise ValueError(f"Comparison names must differ: {names}")
        if not 0 < self.prior < 1:
            raise ValueError(
                f"The prior must lie strictly between 0 and 1, not {self.prior}"
            )
        if self.training_sample is not None and self.training_sample < 0:
            raise ValueError(
                f"The training sample must not be negative: {self.training_sample}"
            )


DEFAULT_SETTINGS = Settings()

# For large inputs: omitting the country rule avoids comparing all pairs within a country.
STRICT_SETTINGS = Settings(blocking_rules=(prefix_rule(3),))


def validate_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")


def all_patterns(comparisons: Sequence[Comparison]) -> list[Pattern]:
    """Return every possible comparison vector, in ascending order."""
    return list(product(*(range(len(comparison.levels)) for comparison in comparisons)))
