"""Skew-resistant many-to-one joins that salt hot keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which rules out the common case here: joining a DataFrame back to an aggregate of itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID, ID_L, ID_R
from firmfold.functions.rows import create_local_dataframe
from firmfold.limits import KEY_ROWS

# Caps the size of the broadcast hot-key table. Any omitted key has under 1/250,000 of the rows.
_MAX_HOT_KEYS = 250_000

# Expected sample count for a key at the row limit, and the minimum count for a reliable estimate.
_SAMPLED_AT_LIMIT, _FEWEST_SAMPLED = 400, 12

_HOT_KEY = "_firmfold_hot_key"
_SALTS = "_firmfold_salts"
_SALT = "_firmfold_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    Uses a regular join if either side is within Spark's broadcast threshold. Otherwise, hot keys
    are detected by sampling and each is assigned a number of salts proportional to its row count.
    Its rows are distributed across those salts and its lookup rows are replicated for each salt.

    Args:
        how: Join type: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: A DataFrame with the same hot keys as ``df`` that is cheaper to sample.
        nulls_match: Whether to compare join keys with null-safe equality.
    """
    hot_keys = None
    if not (_is_broadcastable(lookup_df) or _is_broadcastable(df)):
        hot_keys = _find_hot_keys(df if keys_like is None else keys_like, keys)
    return _salted_join(df, lookup_df, list(keys), how, hot_keys, nulls_match)


def join_pair_lookup(
    pairs: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    *,
    by: Sequence[str] = (),
    ids_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table on both ids of each pair, suffixing its columns with ``_l`` and ``_r``.

    Args:
        by: Additional join keys shared by ``pairs`` and ``lookup_df``.
        ids_like: Pairs with the same hot ids, on either side, that are cheaper to sample.
    """
    hot_keys = None
    if not (_is_broadcastable(lookup_df) or _is_broadcastable(pairs)):
        ids = F.explode(F.array(ID_L, ID_R)).alias(ID)
        hot_keys = _find_hot_keys(
            (pairs if ids_like is None else ids_like).select(*by, ids), [*by, ID]
        )
    joined = pairs
    for suffix in ("_l", "_r"):
        suffixed = lookup_df.toDF(
            *(name if name in by else name + suffix for name in lookup_df.columns)
        )
        joined = _salted_join(
            joined, suffixed, [*by, ID + suffix], how, hot_keys, nulls_match=False
        )
    return joined.select(
        *pairs.columns, *(c for c in joined.columns if c not in pairs.columns)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each key above the row limit or mean partition size."""
    limit = KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias(_HOT_KEY)).count()
    )
    rows_per_partition = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / num_partitions, F.lit(_FEWEST_SAMPLED)
    )
    num_salts = F.ceil(
        2 * F.col("count") / F.least(rows_per_partition, F.lit(limit * fraction))
    )
    top_keys = (
        key_counts.select(_HOT_KEY, num_salts.alias(_SALTS))
        .filter(F.col(_SALTS) > 2)
        .orderBy(F.desc(_SALTS))
        .take(_MAX_HOT_KEYS)
    )
    schema = f"{_HOT_KEY} bigint, {_SALTS} int"
    return (
        create_local_dataframe(df.sparkSession, top_keys, schema) if top_keys else None
    )


def _with_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    joined = df.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col(_HOT_KEY), "left"
    )
    return joined.fillna({_SALTS: 1}).withColumn(_SALT, salt).drop(_HOT_KEY, _SALTS)


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return quoted column names, excluding maps and variants, which Spark cannot hash."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return ["`" + name.replace("`", "``") + "`" for name in names]


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
    nulls_match: bool,
) -> DataFrame:
    if hot_keys is not None:
        # Include the partition id so that duplicate rows are also distributed across salts.
        row_hash = F.xxhash64(*_hashable_columns(df), F.spark_partition_id())
        all_salts = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
        key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
        df = _with_salt(df, keys, hot_keys, F.pmod(row_hash, F.col(_SALTS)).cast("int"))
        lookup_df = _with_salt(
            lookup_df.withColumns(key_casts), keys, hot_keys, all_salts
        )
        keys = [*keys, _SALT]
    if not nulls_match:
        return df.join(lookup_df, keys, how).drop(_SALT)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        _SALT, *aliases.values()
    )
