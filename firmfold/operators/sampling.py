"""Reproducible random sampling with an exact sample size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import ID
from firmfold.functions.arithmetic import deterministic_uniform
from firmfold.storage.scratch import materialize

DEFAULT_SEED = 42

# Factor by which the row count may be overestimated before a second scan is needed.
_COUNT_TOLERANCE = 1.1


def exact_sample(
    df: DataFrame,
    size: int | None,
    keys: Sequence[str] = (ID,),
    seed: int = DEFAULT_SEED,
    rough_count: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if size is 0, None or too large.

    Selects the rows with the smallest hash of ``keys``, which must be unique, so the result is
    independent of row order and partitioning. A filter on that hash, which Spark pushes below any
    shuffle, oversamples slightly, and only the excess rows are ranked and removed.

    rough_count: an approximate row count, used to skip counting. It never affects the sample.
    """
    if size is not None and size < 0:
        raise ValueError(f"The sample size must not be negative, not {size}")
    if not size:
        return df
    random_value = deterministic_uniform(seed, *keys)
    fraction = oversampling_fraction(
        size, df.count() if rough_count is None else rough_count
    )
    while True:
        candidates = materialize(df.filter(random_value < fraction))
        candidate_count = candidates.count()
        if candidate_count > size:
            excess_rows = candidates.orderBy(
                random_value.desc(), *map(F.desc, keys)
            ).limit(candidate_count - size)
            return candidates.join(excess_rows, list(keys), "left_anti").select(
                df.columns
            )
        if candidate_count == size or fraction >= 1:
            return candidates
        fraction *= oversampling_fraction(size, candidate_count)


def oversampling_fraction(size: int, population: int) -> float:
    """Return a sampling fraction that yields at least ``size`` rows with very high probability."""
    return _COUNT_TOLERANCE * (size + 6 * math.sqrt(size) + 10) / max(population, 1)
