"""String similarities as columns. All work on code points, and give null for a null input."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from firmfold.functions.measures import (
    BOOST_THRESHOLD,
    MAX_PREFIX,
    PREFIX_SCALE,
    Jaccard,
    Jaro,
    JaroWinkler,
)
from firmfold.functions.minhash import minhash_buckets
from firmfold.functions.text import prefix, distinct_words

# The measures that a comparison level may name, as they are computed inside a task.
BATCH_MEASURES = {
    "jaro_winkler": JaroWinkler,
    "jaccard_chars": Jaccard.of_characters,
    "jaccard_tokens": Jaccard.of_words,
}

# The similarities that SQL conditions in settings may call, with the measure each stands for.
SQL_SIMILARITIES = {
    "jaro_winkler_sim": "jaro_winkler",
    "jaccard_similarity": "jaccard_chars",
    "jaccard_tokens": "jaccard_tokens",
}


def jaro(left: Column | str, right: Column | str) -> Column:
    """Jaro similarity; 0 if no characters match, as with an empty text."""
    return _make_arrow_udf("jaro", Jaro)(left, right)


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Jaro similarity with Winkler's bonus for a common prefix."""
    return _make_arrow_udf("jaro_winkler", JaroWinkler)(left, right)


def add_prefix_bonus(
    similarity: Column, left: Column | str, right: Column | str
) -> Column:
    """Turn the Jaro similarity of two texts into their Jaro-Winkler similarity."""
    shared = sum(
        ((F.length(left) >= n) & (prefix(left, n) == prefix(right, n))).cast("int")
        for n in range(1, MAX_PREFIX + 1)
    )
    raised = similarity + shared * PREFIX_SCALE * (1 - similarity)
    return F.when(similarity > BOOST_THRESHOLD, raised).otherwise(similarity)


def jaccard_chars(left: Column | str, right: Column | str) -> Column:
    """Jaccard similarity of the sets of code points; 0 if both are empty.

    An Arrow function, because splitting texts into arrays of characters is several times slower.
    """
    return _make_arrow_udf("jaccard_chars", Jaccard.of_characters)(left, right)


def jaccard_tokens(left: Column | str, right: Column | str) -> Column:
    """Jaccard similarity of the sets of words; 0 if both are empty."""
    sets = distinct_words(left), distinct_words(right)
    either = F.array_size(F.array_union(*sets))
    return F.array_size(F.array_intersect(*sets)) / F.greatest(either, F.lit(1))


SIMILARITIES = {
    "jaro_winkler": jaro_winkler,
    "jaccard_chars": jaccard_chars,
    "jaccard_tokens": jaccard_tokens,
}


def register_sql_functions(spark: SparkSession, *statements: str | None) -> None:
    """Make the functions of this package that the SQL statements name callable in the session."""
    named = " ".join(filter(None, statements)).lower()
    for sql_name, measure in SQL_SIMILARITIES.items():
        if sql_name in named:
            spark.udf.register(
                sql_name, _make_arrow_udf(sql_name, BATCH_MEASURES[measure])
            )
    if minhash_buckets.__name__ in named:
        spark.udf.register(
            minhash_buckets.__name__, F.arrow_udf(minhash_buckets, "array<long>")
        )


def _make_arrow_udf(name: str, measure_on: Callable) -> Callable[..., Column]:
    """A function of two texts that prepares each distinct text of an Arrow batch only once."""

    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(
            [left.cast(pa.large_string()), right.cast(pa.large_string())]
        )
        distinct = texts.fill_null("").dictionary_encode()
        values = measure_on(distinct.dictionary).between(
            *np.split(distinct.indices.to_numpy(), 2)
        )
        return pc.if_else(pc.and_(left.is_valid(), right.is_valid()), values, None)

    similarity.__name__ = name
    return F.arrow_udf(similarity, DoubleType())
