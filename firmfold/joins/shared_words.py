"""Jaccard similarity join on the words in names, using prefix filtering to avoid a cross join.

With words sorted by ascending frequency, two similar names must share one of their first few words
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Names are therefore
joined on their rare words, and almost never on a legal form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, NAME
from firmfold.functions.text import distinct_words
from firmfold.joins.skew import join_lookup
from firmfold.joins.tiles import join_blocks
from firmfold.storage.scratch import materialize


def shared_word_pairs(names: DataFrame, cutoff: float) -> DataFrame:
    """Return same-country name pairs whose word sets have Jaccard similarity of at least ``cutoff``.

    names: distinct combinations of cleaned name and country.
    """
    if not 0 < cutoff <= 1:
        raise ValueError(f"The cut-off must be above 0 and at most 1, not {cutoff}")
    tokenized = materialize(
        _with_shared_words(names).filter(f"size(words) >= {_needed(cutoff)}")
    )

    # The name with fewer words must share a larger fraction of them, so a shorter prefix suffices.
    probe_prefixes = _explode_prefix_words(tokenized, cutoff, "l")
    index_prefixes = _explode_prefix_words(tokenized, 2 * cutoff / (1 + cutoff), "r")
    overlap = "size(array_intersect(words_l, words_r))"
    return (
        join_blocks(probe_prefixes, index_prefixes, [COUNTRY, "word"])
        .filter(
            "word_count_l > word_count_r OR word_count_l = word_count_r AND name_l < name_r"
        )
        .selectExpr(
            COUNTRY,
            "least(name_l, name_r) AS name_l",
            "greatest(name_l, name_r) AS name_r",
            f"{overlap} / (word_count_l + word_count_r - {overlap}) AS jaccard_tokens",
        )
        .filter(F.col("jaccard_tokens") >= cutoff)
        .distinct()
    )


def _with_shared_words(names: DataFrame) -> DataFrame:
    """Return each name's ``word_count`` and the ``words`` it shares with other names, rarest first."""
    # With a plain explode, Spark would tokenize each name twice more to filter out empty arrays.
    occurrences = names.select(
        COUNTRY, NAME, distinct_words(NAME).alias("words")
    ).selectExpr(
        COUNTRY, NAME, "size(words) AS word_count", "explode_outer(words) AS word"
    )
    frequencies = (
        occurrences.groupBy(COUNTRY, "word")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    return (
        join_lookup(occurrences, materialize(frequencies), [COUNTRY, "word"])
        .groupBy(NAME, COUNTRY, "word_count")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "word")))["word"].alias(
                "words"
            )
        )
    )


def _explode_prefix_words(
    tokenized: DataFrame, overlap_ratio: float, side: str
) -> DataFrame:
    return tokenized.selectExpr(
        COUNTRY,
        f"{NAME} AS name_{side}",
        f"word_count AS word_count_{side}",
        f"words AS words_{side}",
        f"explode(slice(words, 1, greatest(size(words) - {_needed(overlap_ratio)} + 1, 0))) AS word",
    )


def _needed(overlap_ratio: float) -> str:
    return f"int(ceil(word_count * {overlap_ratio}D - 1e-9))"
