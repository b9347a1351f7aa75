"""Expression helpers for operators implemented entirely with Spark higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark otherwise recomputes it per use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum, maximum or other associative scan over an array of non-null numbers.

    Each pass doubles the lookback offset, for O(n log n) work. Appending to an accumulator array
    would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < offset, value).otherwise(
                combine(F.get(acc, i - offset), value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (``value``, ``end``), with code point offsets.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(
            F.size(matches) > 0, prefix_scan(lengths, lambda a, b: a + b)
        ).otherwise(F.array())
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
