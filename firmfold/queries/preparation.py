"""Input cleaning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.columns import COUNTRY, MENTION_ID, NAME
from firmfold.operators.cleaning import rejected_rows, report_record_count
from firmfold.queries.inputs import cleaned_records
from firmfold.reports import quality
from firmfold.sources.csv_delivery import validate_files
from firmfold.sources.tables import read_table


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise company names and countries, dropping records where either is null or empty."""
    records = cleaned_records(spark, data_dir)
    report_record_count(records)
    return records


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and malformed record counts for each input CSV file."""
    return validate_files(read_table(spark, data_dir, "company_csv_lines"))


def rejected_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw mentions rejected by cleaning, with reasons, so they can be fixed upstream."""
    mentions = read_table(spark, data_dir, "company_mentions")
    projected = mentions.select(
        MENTION_ID, NAME, COUNTRY, "source_system", "document_ref"
    )
    return rejected_rows(projected).distinct()


def repeated_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate company ids. An empty result means they can serve as unique record ids."""
    return quality.find_duplicate_ids(
        cleaned_records(spark, data_dir, "company_id"), "company_id"
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mention names and countries that are null, empty or changed by cleaning, per source."""
    return quality.quality_profile(read_table(spark, data_dir, "company_mentions"))


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per country code. A malformed code puts its mentions in a separate block."""
    return quality.country_code_audit(read_table(spark, data_dir, "company_mentions"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of company records that are exact duplicates after cleaning."""
    return quality.exact_duplicate_groups(
        read_table(spark, data_dir, "company_records")
    )
