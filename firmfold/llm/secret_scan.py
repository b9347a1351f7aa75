"""Detect and redact credentials using known regex patterns and sliding-window entropy.

Everything here is a row-level Spark expression, so there is no shuffle and no Python on executors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.llm.corpus import TEXT, sanitize_text, with_text
from firmfold.llm.expressions import let, find_matches_with_offsets, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    The secret is capture group ``group``, which must extend to the end of the match. Secrets
    shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is a secret if any of its windows has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", "(?<![0-9a-f])[0-9a-f]{24,}", min_length=24),
)

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each threshold detects about 97% of random strings that are exactly one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", _DIGITS + "abcdefABCDEF", window=24, min_bits=3.1),
    CharacterClass("entropy_upper", _DIGITS + _UPPER, window=20, min_bits=3.5),
    CharacterClass(
        "entropy_mixed", _DIGITS + _UPPER + _UPPER.lower() + "+/_-", 20, 3.7
    ),
)

# Matches camel-case words, a number, an uppercase word, or anything too short to be random.
_NAME_PART = (
    r"(?:[A-Z]{0,5}[a-z]{2,}+)++[A-Z]*+[0-9]*+|[0-9]++|[A-Z]++|[A-Za-z0-9]{0,3}"
)

# High-entropy false positives: UUIDs, checksums, placeholders, identifiers and paths.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
    rf"^(?:(?:{_NAME_PART})(?:[+/_-]|$))++$",
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules. The allow-list suppresses entropy findings only, never pattern matches.

    whole_matches: report the span of the entire pattern match, such as ``token=abcdef``, rather
        than only the trailing secret value.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False


DEFAULT_RULES = SecretRules()


def find_secrets(docs: DataFrame, rules: SecretRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``secrets`` column with the (``kind``, ``start``, ``end``) of every secret in the text.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Null or empty text has no spans.
    Rows are scanned independently, so duplicate rows and null ids are kept and empty input gives
    empty output. An existing ``secrets`` column is replaced.
    """
    return docs.withColumn("secrets", secret_spans(sanitize_text(), rules))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = DEFAULT_RULES, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlaps and preserving all rows and columns.

    Null texts and texts without secrets are unchanged. ``n_chars`` is updated to match the text.
    """

    def redact(spans: Column) -> Column:
        redacted = let(
            F.split(sanitize_text(), ""),
            lambda chars: _redact_spans(chars, spans, marker),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col(TEXT))

    return with_text(docs, let(secret_spans(sanitize_text(), rules), redact))


def secret_spans(text: Column, rules: SecretRules = DEFAULT_RULES) -> Column:
    """Return the sorted secret spans of a non-null text. See ``find_secrets`` for the format."""
    kinds = F.lit([rule.kind for rule in (*rules.shapes, *rules.classes)])

    def scan(full_text: Column) -> Column:
        ranked_rules = enumerate(rules.shapes)
        span_arrays = [
            _pattern_spans(full_text, rule, rank, rules.whole_matches)
            for rank, rule in ranked_rules
        ]
        if rules.classes:
            span_arrays.append(_entropy_spans(full_text, rules))
        return F.sort_array(F.concat(*span_arrays))

    def resolve_kind(span: Column) -> Column:
        kind = kinds[span["rank"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return F.transform(let(text, scan), resolve_kind)


def max_window_entropy(run: Column, character_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of ``run``.

    ``run`` consists of characters from the class's alphabet. A window of w characters with counts
    c has entropy log2(w) - sum(c log2 c) / w. Sliding it changes only two counts, so the sum is
    updated incrementally rather than recomputed.
    """
    window = character_class.window
    alphabet = character_class.alphabet
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = F.lit(
        [upper - lower for lower, upper in zip(entropy_terms, entropy_terms[1:])]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_max_entropy(symbols: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            entering = symbols[position]
            leaving = F.coalesce(F.get(symbols, position - window), F.lit(-1))
            decrement = F.when(
                leaving >= 0, term_deltas[counts[leaving] - 1]
            ).otherwise(0.0)
            delta = F.when(
                entering != leaving, term_deltas[counts[entering]] - decrement
            ).otherwise(0.0)
            total = acc["total"] + delta
            updated_counts = F.transform(
                counts,
                lambda count, symbol: count
                + (symbol == entering).cast("int")
                - (symbol == leaving).cast("int"),
            )
            return make_state(
                updated_counts,
                total,
                F.least(acc["least"], F.when(position >= window - 1, total)),
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(entropy_terms[window]),
        )
        final_state = F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        )
        return math.log2(window) - final_state["least"] / window

    alphabet_indices = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return let(alphabet_indices, compute_max_entropy)


def _span(length: Column, end: Column, rank: int) -> Column:
    return F.struct(
        (end - length).alias("start"), F.lit(rank).alias("rank"), end.alias("end")
    )


def _pattern_spans(
    text: Column, rule: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        secret = match["value"]
        if rule.group:
            secret = F.regexp_extract(secret, rule.pattern, rule.group)
        return F.length(secret)

    def to_span(match: Column) -> Column:
        length = F.length(match["value"]) if whole_matches else secret_length(match)
        return _span(length, match["end"], rank)

    matches = find_matches_with_offsets(text, rule.pattern)
    valid_matches = F.filter(
        matches, lambda match: secret_length(match) >= rule.min_length
    )
    return F.transform(valid_matches, to_span)


def _entropy_spans(text: Column, rules: SecretRules) -> Column:
    """Find candidate runs in one scan using the combined alphabet, then check entropy per class."""
    alphabet = "".join(character_class.alphabet for character_class in rules.classes)
    min_window = min(character_class.window for character_class in rules.classes)
    candidates = find_matches_with_offsets(text, _run_pattern(alphabet, min_window))
    if rules.allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in rules.allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allow_pattern)
        )

    def scan_candidate(candidate: Column) -> Column:
        ranked_rules = enumerate(rules.classes, start=len(rules.shapes))
        return F.concat(
            *(
                _high_entropy_run_spans(candidate, rule, rank)
                for rank, rule in ranked_rules
            )
        )

    return F.flatten(F.transform(candidates, scan_candidate))


def _high_entropy_run_spans(
    candidate: Column, character_class: CharacterClass, rank: int
) -> Column:
    pattern = _run_pattern(character_class.alphabet, character_class.window)
    high_entropy_runs = F.filter(
        find_matches_with_offsets(candidate["value"], pattern),
        lambda run: max_window_entropy(run["value"], character_class)
        >= character_class.min_bits,
    )
    offset = candidate["end"] - F.length(candidate["value"])
    return F.transform(
        high_entropy_runs,
        lambda run: _span(F.length(run["value"]), offset + run["end"], rank),
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex that matches maximal runs of the alphabet's characters.

    The lookbehind avoids retrying the match at each letter of a word.
    """
    escaped_chars = "".join(
        char if char.isalnum() else "\\" + char for char in sorted(set(alphabet))
    )
    return f"(?<![{escaped_chars}])[{escaped_chars}]{{{min_length},}}"


def _redact_spans(chars: Column, spans: Column, marker: str) -> Column:
    """Join the text outside the spans, inserting ``marker`` in place of each removed range."""
    gap_starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    gap_ends = F.concat(spans["start"], F.array(F.size(chars)))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.when(
            start <= end, F.array_join(F.slice(chars, start + 1, end - start), "")
        ),
    )
    return F.array_join(gaps, marker)
