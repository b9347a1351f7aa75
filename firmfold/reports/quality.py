"""Data quality reports for raw input and the effects of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME, RECORDS, SOURCE
from firmfold.functions.arithmetic import safe_divide, total
from firmfold.functions.rows import explode_rows
from firmfold.functions.text import clean_country, clean_name, null_to_empty
from firmfold.operators.cleaning import clean
from firmfold.storage.scratch import materialize


def find_duplicate_ids(records: DataFrame, id_column: str) -> DataFrame:
    """Return ``id_column`` values shared by multiple cleaned records, treating null as empty."""
    return (
        records.groupBy(null_to_empty(id_column).alias(id_column))
        .agg(
            F.count("*").alias(RECORDS),
            F.count_distinct(NAME, COUNTRY).alias("variants"),
            F.min(ID).alias("first_unique_id"),
        )
        .filter(F.col(RECORDS) > 1)
    )


def quality_profile(raw_records: DataFrame) -> DataFrame:
    """Count null, empty, changed and distinct values per source and matching column.

    Values are highly repetitive, so they are aggregated first to clean each distinct value once.
    """
    unpivoted = explode_rows(
        {"column_name": name, "raw": F.col(name)} for name in (NAME, COUNTRY)
    )
    is_name = F.col("column_name") == NAME
    cleaned = F.when(is_name, clean_name("raw")).otherwise(clean_country("raw"))
    by_cleaned_value = (
        raw_records.select(null_to_empty(SOURCE).alias(SOURCE), unpivoted)
        .groupBy(SOURCE, "column_name", "raw")
        .count()
        .withColumn("cleaned", cleaned)
        .groupBy(SOURCE, "column_name", "cleaned")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.expr("if(raw IS NULL, count, 0)")).alias("null_values"),
            total(F.expr("if(raw IS NOT NULL AND cleaned = '', count, 0)")).alias(
                "empty_values"
            ),
            total(F.expr("if(cleaned NOT IN ('', raw), count, 0)")).alias(
                "changed_values"
            ),
            F.count("raw").alias("distinct_raw"),
        )
    )
    sums = [F.sum(name).alias(name) for name in by_cleaned_value.columns[3:]]
    distinct_cleaned = F.count_if(F.col("cleaned") != "").alias("distinct_cleaned")
    return by_cleaned_value.groupBy(SOURCE, "column_name").agg(*sums, distinct_cleaned)


def country_code_audit(raw_mentions: DataFrame) -> DataFrame:
    """Count mentions per cleaned country and check that each code is two letters."""
    with_raw_country = raw_mentions.select(
        "mention_id", NAME, COUNTRY, F.col(COUNTRY).alias("raw")
    )
    country_counts = materialize(
        clean(with_raw_country)
        .drop(NAME)
        .distinct()
        .groupBy(COUNTRY)
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("raw").alias("raw_spellings"),
        )
    )
    return country_counts.select(
        COUNTRY,
        "mentions",
        safe_divide("mentions", country_counts.agg(F.sum("mentions")).scalar()).alias(
            "share"
        ),
        "raw_spellings",
        F.col(COUNTRY).rlike(r"\A[A-Z]{2}\z").alias("well_formed"),
    )


def exact_duplicate_groups(raw_records: DataFrame) -> DataFrame:
    """Summarise groups of records that have the same name and country after cleaning."""
    return (
        clean(raw_records.withColumn("raw_name", F.col(NAME)))
        .groupBy(NAME, COUNTRY)
        .agg(
            F.count("*").alias(RECORDS),
            F.min(ID).alias("first_unique_id"),
            F.count_distinct("raw_name").alias("raw_spellings"),
            F.count_distinct(SOURCE).alias("sources"),
        )
        .filter(F.col(RECORDS) > 1)
    )
