"""Write and read results as standard CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, RESULT_COLUMNS
from firmfold.operators.representatives import sort_result
from firmfold.sources.csv_lines import (
    BLANK,
    IS_HEADER,
    TEXT,
    split_raw_fields,
    read_csv_lines,
    unquoted,
)
from firmfold.storage.scratch import scratch_scope

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_COLUMNS = (NAME, COUNTRY, "representative_name", "representative_country")

# Candidate types for schema inference, narrowest first, with the pattern their values must match.
# Integers that overflow a bigint remain strings, since a double would lose precision.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "(?![+-]?[0-9]{16,}$)[-+.0-9eE]+|NaN|-?Infinity",
    "boolean": "(?i:true|false)",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to ``folder``. Fail if it already exists."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def write_result_csv(result: DataFrame, folder: str) -> None:
    """Write the result columns as CSV, globally sorted across part files in file name order."""
    write_csv(sort_result(result.select(*RESULT_COLUMNS)), folder)


def read_result_csv(
    spark: SparkSession, folder: str, text_ids: bool = False
) -> DataFrame:
    """Read result CSV files and infer the schema. Files are scanned once, large ones in parallel.

    Names and countries remain strings even if they all look numeric. With ``text_ids`` the ids do
    too, preserving leading zeros. Unquoted empty fields are read as null. Raise an error if a
    record does not match the header or if headers differ between files.
    """
    string_columns = (*_TEXT_COLUMNS, *((ID, CLUSTER) if text_ids else ()))
    with scratch_scope(spark) as materialize_output:
        df = materialize_output(_parse_string_columns(read_csv_lines(spark, folder)))
    inferred_types = df.agg(F.array(*map(_infer_type, df.columns))).first()[0]
    return df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in zip(df.columns, inferred_types)
            if name not in string_columns
        }
    )


def _parse_string_columns(records: DataFrame) -> DataFrame:
    parsed = records.filter(~F.col(TEXT).rlike(BLANK)).withColumn(
        "fields", split_raw_fields(F.col(TEXT))
    )
    headers = (
        parsed.filter(IS_HEADER)
        .select(F.transform("fields", unquoted))
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or not (column_names := headers[0][0]):
        raise ValueError("The files of a result must all begin with the same header")
    values = F.transform("fields", lambda field: F.when(field != "", unquoted(field)))
    mismatch_error = F.raise_error(
        F.concat(F.lit("A record does not fit the header: "), TEXT)
    )
    validated = F.when(F.size("fields") == len(column_names), values).otherwise(
        mismatch_error
    )
    columns = (F.col("values")[i].alias(name) for i, name in enumerate(column_names))
    return (
        parsed.filter(~F.col(IS_HEADER))
        .select(validated.alias("values"))
        .select(*columns)
    )


def _infer_type(column: str) -> Column:
    """Build an aggregate that returns the first type matching all non-null values, else string."""
    value = F.col(column)

    def all_match_type(dtype: str) -> Column:
        matches_pattern = value.rlike(rf"\A(?:{_TYPE_PATTERNS[dtype]})\z")
        return F.every(
            F.when(
                value.isNotNull(), matches_pattern & value.try_cast(dtype).isNotNull()
            )
        )

    return F.coalesce(
        *(F.when(all_match_type(dtype), dtype) for dtype in _TYPE_PATTERNS),
        F.lit("string"),
    )
