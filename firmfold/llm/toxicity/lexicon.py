"""Score documents for toxicity using a weighted lexicon and an Aho-Corasick matcher."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.llm.corpus import sanitize_text
from firmfold.llm.toxicity.folding import normalise_words

TOXICITY_THRESHOLD = 0.3

# Added to the word count so that a single match in a short text does not inflate the rate.
_SMOOTHING_WORDS = 50
_MAX_RATE = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as ``sigmoid(bias + sum(weight * rate))``.

    A term's rate is its matches per 100 words, capped at 2 to limit the effect of repetition.

    weights: weight of each word or phrase; a trailing ``*`` matches any suffix.
    exceptions: benign phrases within which term matches are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0


# Common English insults, used to seed training and as a fallback when there are no labels.
_INSULTS = (
    "asshole*, bastard*, bitch*, clown, cretin*, disgusting, dumbass*, fuck*, go to hell, idiot*, "
    "imbecile*, jerk, kill yourself, loser*, moron*, pathetic, scum, scumbag*, shut up, stupid*, "
    "trash, worthless"
)
_BENIGN_PHRASES = (
    "circus clown, clown fish, idiot proof, jerk chicken, knee jerk, loser bracket, "
    "pathetic fallacy, pond scum, soap scum, take out the trash, trash bag*, trash bin*, trash can*"
)
DEFAULT_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS.split(", "), 3.0), tuple(_BENIGN_PHRASES.split(", "))
)


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over normalised text."""

    def __init__(self, lexicon: Lexicon):
        self._bias = lexicon.bias
        self._weights = list(lexicon.weights.values())
        indices_by_pattern: dict[str, list[int]] = {}
        for index, term in enumerate(lexicon.weights):
            indices_by_pattern.setdefault(_term_pattern(term), []).append(index)
        indices_by_pattern |= {
            _term_pattern(phrase): [] for phrase in lexicon.exceptions
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, term_indices in indices_by_pattern.items():
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (len(pattern), len(pattern.rstrip()), term_indices)
                )
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[int, float]:
        """Return the rate of each matched term, keyed by its index in the lexicon."""
        words = normalise_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        counts, exception_end = Counter(), 0
        for start, neg_length, term_indices in sorted(
            (end + 1 - padded_length, -length, term_indices)
            for end, (padded_length, length, term_indices) in matches
        ):
            if not term_indices:
                exception_end = max(exception_end, start - neg_length)
            elif start - neg_length > exception_end:
                counts.update(term_indices)
        scale = 100 / (len(words) + _SMOOTHING_WORDS)
        return {index: min(count * scale, _MAX_RATE) for index, count in counts.items()}

    def score(self, text: str) -> float:
        weighted_sum = sum(
            self._weights[index] * rate for index, rate in self.rates(text).items()
        )
        return (1 + math.tanh((self._bias + weighted_sum) / 2)) / 2


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on each row's full text, without a shuffle.

    Null or empty text scores the same as text with no matches. Duplicate rows and null ids are
    kept, empty input gives empty output, and an existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn("toxicity", _toxicity_score(lexicon))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.filter(_toxicity_score(lexicon) < threshold)


def _toxicity_score(lexicon: Lexicon) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return F.arrow_udf(score, "double")(sanitize_text())


def _term_pattern(term: str) -> str:
    """Pad a normalised term with spaces to match at word boundaries; stems get no trailing space."""
    return " " + " ".join(normalise_words(term)) + ("" if term.endswith("*") else " ")
