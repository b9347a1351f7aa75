"""Shared conventions for corpus operators: column names, null handling and derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"

# Identifies a row by id-based priority and content hash, even when ids are null or duplicated.
ROW_KEY = ["seniority", "checksum"]

_MAX_ID = 2**63 - 1


def sanitize_text(column: str = TEXT) -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns. Deduplication keeps the smallest id; null ids sort last."""
    priority = F.coalesce(F.col(DOC_ID).cast("bigint"), F.lit(_MAX_ID))
    return [priority.alias("seniority"), F.xxhash64(sanitize_text()).alias("checksum")]


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text; 64 bits would collide in a corpus of 10^12 texts."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column and recompute ``n_chars`` if that column is present."""
    updated_df = docs.withColumn(TEXT, text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", F.length(TEXT).cast("bigint"))
