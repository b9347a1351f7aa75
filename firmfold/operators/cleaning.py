"""Clean and validate raw company rows for matching."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME, RECORDS, REQUIRED_COLUMNS
from firmfold.functions.text import (
    clean_country,
    clean_name,
    has_name,
    null_to_empty,
    strip,
)

log = logging.getLogger(__name__)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` that lists any missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def require_unique_ids(records: DataFrame) -> None:
    """Raise ``ValueError`` if there are duplicate ids, reporting one of them."""
    duplicate = records.groupBy(ID).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"{ID} {duplicate[ID]!r} occurs {duplicate['count']} times")


def is_usable() -> Column:
    """Return a predicate for raw rows whose name and country are both non-empty after cleaning."""
    return has_name(NAME) & (clean_country(COUNTRY) != "")


def normalise(df: DataFrame) -> DataFrame:
    """Replace name and country with their cleaned forms, which may be empty."""
    return df.withColumns({NAME: clean_name(NAME), COUNTRY: clean_country(COUNTRY)})


def clean(df: DataFrame) -> DataFrame:
    """Normalise name and country and drop rows that lack either. Other columns pass through."""
    require_columns(df, REQUIRED_COLUMNS)
    return normalise(df.filter(is_usable()))


def clean_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the id, cleaned name, cleaned country and ``keep`` columns of every valid row."""
    columns = list(dict.fromkeys([ID, NAME, COUNTRY, *keep]))
    require_columns(df, columns)
    return clean(df.filter(F.col(ID).isNotNull()).select(*columns))


def report_record_count(records: DataFrame) -> int:
    """Log and return the number of cleaned records."""
    count = records.count()
    log.info("%d records are left after cleaning", count)
    return count


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with the first ``reason`` that applies."""
    require_columns(df, REQUIRED_COLUMNS)
    reason = (
        F.when(strip(null_to_empty(NAME)) == "", "name_missing")
        .when(~has_name(NAME), "name_only_symbols")
        .otherwise("country_missing")
    )
    return df.filter(~is_usable()).withColumn("reason", reason)


def distinct_spellings(
    records: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    **extra_aggregates: Column,
) -> DataFrame:
    """Deduplicate on the matching columns, keeping the smallest id and a ``records`` count.

    Records that are equal in those columns give identical comparison results, so matching
    processes each distinct combination (spelling) once, regardless of its number of duplicates.

    extra_aggregates: additional aggregates over each spelling's records, keyed by output column.
    """
    aggregates = {ID: F.min(ID), RECORDS: F.count("*"), **extra_aggregates}
    spellings = records.groupBy(*columns).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return spellings.select(ID, *columns, RECORDS, *extra_aggregates)
