"""Small test corpora and reference implementations. All text is randomly generated."""

import math
import random
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.rows import create_local_dataframe
from tests.support.brute_force import components

_SYLLABLES = "ba de fi go ku la me ni po ru sä té vo wi zu".split()


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return create_local_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus two edge cases: a dotted column name and a map column."""
    edge_case_columns = {
        "a.b": F.lit("mine"),
        "tags": F.create_map(F.lit("k"), F.lit(1)),
    }
    return df.withColumns({**dict.fromkeys(names, F.lit("mine")), **edge_case_columns})


def shingle_weights(text: str | None, weighted: bool = True) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        shingle: 1 + weighted * math.log(count) for shingle, count in counts.items()
    }


def probability_jaccard(x: Mapping[tuple, float], y: Mapping[tuple, float]) -> float:
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in {*x, *y}
    )
    return sum(
        num_shared
        / sum(count * max(a / x_i, b / y_i) for (a, b), count in pair_counts.items())
        for (x_i, y_i), num_shared in pair_counts.items()
        if x_i and y_i
    )


def brute_force_clusters(texts: Mapping, weighted: bool = True) -> dict:
    """Map each key to the smallest key in its connected component of similar texts."""
    weights = {key: shingle_weights(text, weighted) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(weights, 2)
        if probability_jaccard(weights[a], weights[b]) > 0.8 - 1e-9
    ]
    return {key: key for key in weights} | components(edges)
