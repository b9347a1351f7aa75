"""A supervised pair matcher trained on clerical review labels."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY_L, COUNTRY_R, NAME_L, NAME_R, PROBABILITY
from firmfold.functions.similarity import jaccard_chars, jaccard_tokens, jaro_winkler
from firmfold.functions.text import distinct_words
from firmfold.storage.scratch import materialize, scratch_scope

_REGULARISATION = 0.01

# Task completion order adds floating-point noise to the fit. Rounding makes reruns reproducible.
_COEFFICIENT_DIGITS = 4


def pair_features() -> dict[str, Column]:
    """Build symmetric similarity features in [0, 1] from the cleaned names and countries."""

    def trigrams(name: str) -> Column:
        start_positions = f"sequence(1, greatest(length({name}) - 2, 1))"
        return F.expr(
            f"array_distinct(transform({start_positions}, i -> substr({name}, i, 3)))"
        )

    def longest_word(name: str) -> Column:
        words_with_length = F.transform(
            distinct_words(name),
            lambda word: F.struct(F.length(word), word.alias("word")),
        )
        return F.array_max(words_with_length)["word"]

    def sorted_words(name: str) -> Column:
        return F.array_join(F.sort_array(distinct_words(name)), " ")

    def containment(left: Column, right: Column) -> Column:
        return F.size(F.array_intersect(left, right)) / F.least(
            F.size(left), F.size(right)
        )

    lengths = F.length(NAME_L), F.length(NAME_R)
    return {
        "same_country": (F.col(COUNTRY_L) == F.col(COUNTRY_R)).cast("double"),
        "jaro_winkler": jaro_winkler(NAME_L, NAME_R),
        "jaro_winkler_sorted_words": jaro_winkler(
            sorted_words(NAME_L), sorted_words(NAME_R)
        ),
        "jaro_winkler_longest_word": jaro_winkler(
            longest_word(NAME_L), longest_word(NAME_R)
        ),
        "jaccard_chars": jaccard_chars(NAME_L, NAME_R),
        "jaccard_tokens": jaccard_tokens(NAME_L, NAME_R),
        "trigram_containment": containment(trigrams(NAME_L), trigrams(NAME_R)),
        "length_ratio": F.least(*lengths) / F.greatest(*lengths),
    }


@dataclass(frozen=True)
class PairMatcher:
    """A logistic regression over ``pair_features``."""

    intercept: float
    coefficients: Mapping[str, float]

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``match_probability`` to pairs that include both sides' cleaned name and country."""
        features = pair_features()
        terms = (features[name] * weight for name, weight in self.coefficients.items())
        return pairs.withColumn(
            PROBABILITY, 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )


def fit_pair_matcher(labelled_pairs: DataFrame) -> PairMatcher:
    """Fit a matcher on pairs with a boolean ``verdict``. With no pairs, it always predicts 0.5."""
    features = pair_features()
    with scratch_scope(labelled_pairs.sparkSession):
        examples = materialize(
            labelled_pairs.select(
                F.array(*features.values()).alias("features"),
                F.col("verdict").cast("double").alias("label"),
            )
        )
        if examples.isEmpty():
            return PairMatcher(0.0, {})
        vectors = examples.withColumn("features", array_to_vector(F.col("features")))
        model = LogisticRegression(regParam=_REGULARISATION).fit(vectors)
    parameters = np.append(model.intercept, model.coefficients.toArray())
    intercept, *coefficients = np.around(parameters, _COEFFICIENT_DIGITS).tolist()
    return PairMatcher(intercept, dict(zip(features, coefficients)))
