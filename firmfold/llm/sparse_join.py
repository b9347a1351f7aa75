"""Join a corpus to a lookup that matches few of its rows, shuffling mostly the matching rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.limits import Limit
from firmfold.llm.corpus import unused_column_name

# Maximum number of 64-bit words, one per row, in the broadcast Bloom filter.
FILTER_WORDS = Limit("spark.firmfold.llm.filterWords", 1 << 22)

_BITS_PER_KEY = 32


def join_sparse(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame,
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` ``join_lookup`` against a materialized lookup.

    Broadcasts a single-hash Bloom filter of the lookup's join keys, so rows it rejects skip the
    shuffle. If there are too many keys for a size-limited filter to help, all rows are shuffled.
    """
    lookup_count = lookup.count()
    num_words = min(
        lookup_count * _BITS_PER_KEY // 64 + 1, FILTER_WORDS.of(df.sparkSession)
    )
    if 2 * lookup_count > 64 * num_words:
        return join_lookup(df, lookup, keys, how, keys_like=keys_like)

    word_col = unused_column_name(df, "filter_word")
    bits_col = unused_column_name(df, "filter_bits")
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(num_words))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({', '.join(keys)}) & 63))")
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    with_bits = df.join(
        F.broadcast(bloom_filter), word_index == F.col(word_col), "left"
    )
    may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        with_bits.filter(cond).drop(word_col, bits_col)
        for cond in (may_match, ~may_match)
    )
    joined = join_lookup(candidates, lookup, keys, how, keys_like=keys_like)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
