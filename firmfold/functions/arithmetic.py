"""Column expressions for pair counts, sums, ratios and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_count(size: Column | str) -> Column:
    """Return n(n-1)/2 as a decimal to avoid overflow on large groups."""
    n = (F.col(size) if isinstance(size, str) else size).cast("decimal(18,0)")
    return (n * (n - 1) / 2).cast("decimal(38,0)")


def total(values: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_none: float | None = None
) -> Column:
    """Divide as doubles, returning ``if_none`` if the denominator is 0 or an operand is null."""
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return quotient if if_none is None else F.coalesce(quotient, F.lit(if_none))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and column values.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
