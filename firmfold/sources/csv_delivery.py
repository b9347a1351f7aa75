"""Validate and load input CSV files, using each file's own header and reading values as strings.

Input rows have the ``file_id``, ``line_no`` and ``raw_line`` columns returned by
``read_csv_lines``. The lowest-numbered line of each file is its header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID, NAME, REQUIRED_COLUMNS
from firmfold.conditions import get_referenced_names
from firmfold.functions.arithmetic import total
from firmfold.joins.skew import join_lookup
from firmfold.operators.cleaning import normalise
from firmfold.settings import DEFAULT_SETTINGS, Settings
from firmfold.sources.csv_lines import (
    BLANK,
    FILE,
    IS_HEADER,
    LINE,
    TEXT,
    split_raw_fields,
    unquoted,
)
from firmfold.storage.scratch import materialize

OWN_ID = "own_id"
RECORD_KINDS = ("complete", "short", "malformed", "blank")

# Records are numbered in chunks of this many lines; only one row per chunk enters the global window.
_LINES_PER_RUN = 1 << 18


@dataclass(frozen=True)
class CsvLoadResult:
    """The result of loading a set of CSV files.

    records: the cleaned records, with ``file_id``, ``line_no``, ``unique_id`` and ``own_id``.
    malformed: the unparseable records from accepted files, with file and line number.
    accepted: the files that have the required columns.
    refused: the rejected files, with their ``missing_columns``.
    record_count, malformed_count: the row counts of ``records`` and ``malformed``.
    """

    records: DataFrame
    malformed: DataFrame
    accepted: DataFrame
    refused: DataFrame
    record_count: int
    malformed_count: int


def validate_files(lines: DataFrame) -> DataFrame:
    """Check each file for the required columns and count its records by kind."""
    headers = _extract_headers(lines)
    counts = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_records")
        for kind in RECORD_KINDS
    ]
    is_accepted = (F.size("missing_columns") == 0).alias("accepted")
    counts_by_file = _classify_lines(lines, headers).groupBy(FILE).agg(*counts)
    return headers.select(FILE, is_accepted, "missing_columns").join(
        counts_by_file, FILE
    )


def load_csv_records(
    lines: DataFrame,
    id_column: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> CsvLoadResult:
    """Parse, number and clean the records of all files whose header has the required columns.

    ``unique_id`` numbers the parseable records from 0 by file and line before cleaning, so each id
    is traceable to its source record. ``own_id`` is the value of ``id_column``, falling back to
    ``unique_id`` for files without that column. Short records are padded with empty strings. Extra
    columns referenced by the settings are also loaded, and are null for files that lack them.
    """
    headers = _extract_headers(lines.filter(IS_HEADER))
    is_accepted = F.size("missing_columns") == 0
    is_malformed = F.col("kind") == "malformed"
    column_mapping = {
        OWN_ID: id_column,
        **{name: name for name in _columns_to_load(headers, settings)},
    }
    positions = [
        F.array_position("header", F.lit(name).cast("string"))
        for name in column_mapping.values()
    ]
    accepted_headers = headers.filter(is_accepted).withColumn(
        "positions", F.array(*positions)
    )

    values = (
        _field_at(F.col("positions")[i]).alias(name)
        for i, name in enumerate(column_mapping)
    )
    malformed_text = F.when(is_malformed, F.col(TEXT)).alias(TEXT)
    parsed = _classify_lines(lines, accepted_headers).select(
        FILE, LINE, "kind", *values, malformed_text
    )
    is_parseable = F.col("kind").isin("complete", "short")
    is_valid = is_parseable & (F.col(NAME) != "") & (F.col(COUNTRY) != "")
    parsed = materialize(
        normalise(parsed)
        .withColumn("run", F.expr(f"{LINE} div {_LINES_PER_RUN}"))
        .withColumn(
            ID,
            F.count_if(is_parseable).over(
                Window.partitionBy(FILE, "run").orderBy(LINE)
            ),
        )
    )

    count_conditions = {
        "readable": is_parseable,
        "usable": is_valid,
        "malformed": is_malformed,
    }
    chunk_counts = materialize(
        parsed.groupBy(FILE, "run")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("so_far", F.sum("readable").over(Window.orderBy(FILE, "run")))
    )
    record_count, malformed_count = chunk_counts.agg(
        total("usable"), total("malformed")
    ).first()
    offsets = chunk_counts.selectExpr(FILE, "run", "so_far - readable AS offset")
    valid_records = (
        join_lookup(parsed.filter(is_valid), offsets, [FILE, "run"])
        .withColumn(ID, F.col("offset") + F.col(ID) - 1)
        .drop("kind", TEXT, "run", "offset")
    )
    return CsvLoadResult(
        records=valid_records.withColumn(
            OWN_ID, F.coalesce(OWN_ID, F.col(ID).cast("string"))
        ),
        malformed=parsed.filter(is_malformed).select(FILE, LINE, TEXT),
        accepted=headers.filter(is_accepted).select(FILE),
        refused=headers.filter(~is_accepted).select(FILE, "missing_columns"),
        record_count=record_count,
        malformed_count=malformed_count,
    )


def _columns_to_load(headers: DataFrame, settings: Settings) -> list[str]:
    """Return the required columns, plus any the settings reference that appear in a header."""
    referenced_names = get_referenced_names(
        settings.blocking_rules, settings.comparisons
    )
    extra_columns = sorted(referenced_names - {ID, *REQUIRED_COLUMNS})
    if extra_columns:
        available = headers.select(
            F.explode(F.array_intersect("header", F.lit(extra_columns)))
        )
        extra_columns = sorted(name for (name,) in available.distinct().collect())
    return [*REQUIRED_COLUMNS, *extra_columns]


def _extract_headers(lines: DataFrame) -> DataFrame:
    names = F.coalesce(
        F.transform(split_raw_fields(F.col(f"first.{TEXT}")), unquoted), F.array()
    )
    return materialize(
        lines.groupBy(FILE)
        .agg(F.min(F.struct(LINE, TEXT)).alias("first"))
        .select(
            FILE, F.col(f"first.{LINE}").alias("header_line"), names.alias("header")
        )
        .withColumn(
            "missing_columns", F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
        )
    )


def _classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines of the files in ``headers``, with raw ``fields`` and ``kind`` added."""
    field_count = F.array_size("fields")
    expected_count = F.col("header_width")
    kind = (
        F.when(F.col(LINE) == F.col("header_line"), "header")
        .when(F.col(TEXT).rlike(BLANK), "blank")
        .when(field_count == expected_count, "complete")
        .when(field_count < expected_count, "short")
        .otherwise("malformed")
    )
    layouts = headers.withColumn("header_width", F.size("header")).drop(
        "header", "missing_columns"
    )
    with_header = join_lookup(lines, layouts, [FILE])
    return with_header.withColumn("fields", split_raw_fields(F.col(TEXT))).withColumn(
        "kind", kind
    )


def _field_at(position: Column) -> Column:
    """Return the field at a 1-based position: empty if out of range, null for position 0."""
    field = F.get("fields", (position - 1).cast("int"))
    return F.when(position > 0, F.coalesce(unquoted(field), F.lit("")))
