"""Read CSV files as numbered raw records, in parallel even within one large file.

Spark's CSV reader cannot split files with multiline fields, lets an unclosed quote consume the
following records, and assumes that all files have the same header. This module instead reads plain
lines and reassembles only the multiline records, regardless of how many lines they span.

Only a line with an unescaped quote (an odd-length run of quotes) can open or close a multiline
field. Three flags fully describe each such *quote line*, so the quote state is computed from those
flags without the line text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.storage.scratch import materialize

FILE = "file_id"
LINE = "line_no"
TEXT = "raw_line"
IS_HEADER = "is_header"

# A field is fully quoted with inner quotes doubled, or has no comma, line break or leading quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\r\n]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
BLANK = r"\A[ \t]*+\z"

# A quoted field with an invalid closing quote is treated as plain text up to the next comma.
_ANY_FIELD = rf'(?>"{_QUOTED_CONTENT}"(?=,|\r?\z)|(?!"{_QUOTED_CONTENT}\z)[^,]*+)'
_UNESCAPED_QUOTE = rf'\A{_QUOTED_CONTENT}"'
_VALID_CLOSING_QUOTE = rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)'
_UNCLOSED_QUOTED_FIELD = rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_CONTENT}\z'


def read_csv_lines(
    spark: SparkSession, path: str, header_on_first_line: bool = False
) -> DataFrame:
    """Read UTF-8 files into one row per record: file, starting line, raw text and ``is_header``.

    A record ends at the first LF, CRLF or CR outside a well-formed quoted field. An opening quote
    that does not start such a field corrupts only its own record. As with any CSV reader, a record
    truncated inside quotes is indistinguishable from a multiline field if the next unescaped
    quote, on a later line, happens to end a field.

    header_on_first_line: don't skip blank lines before the header.
    """
    physical_lines = materialize(_read_physical_lines(spark, path))
    splits = materialize(_compute_split_metadata(physical_lines, header_on_first_line))
    lines = join_lookup(physical_lines, splits, [FILE, "split"]).selectExpr(
        "*", f"position + shift {LINE}"
    )
    records = lines.filter(f"{LINE} >= header").withColumn(
        IS_HEADER, F.expr(f"{LINE} = header")
    )
    if not splits.filter("leaves_open").isEmpty():
        records = _merge_multiline_records(
            records, materialize(_find_multiline_records(lines))
        )
    return records.select(
        FILE, LINE, _strip_line_ending(F.col(TEXT)).alias(TEXT), IS_HEADER
    )


def split_raw_fields(text: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if it cannot be parsed."""
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({FIELD}),"), 1)
    is_plain = ~text.rlike('["\\r\\n]')
    return F.when(is_plain, F.split(text, ",")).when(text.rlike(RECORD), fields)


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _read_physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with an increasing ``position``, keeping CRs and flagging a trailing LF."""
    value = F.col("value")
    has_embedded_cr = F.instr(value, "\r").between(1, F.length(value) - 1)
    parts = F.when(has_embedded_cr, F.split(value, r"(?<=\r)(?!\z)")).otherwise(
        F.array(value)
    )
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            "_metadata.file_path", "_metadata.file_block_start", parts.alias("parts")
        )
        .withColumn("last", F.size("parts") - 1)
        .select("*", F.posexplode("parts").alias("part", TEXT))
        .selectExpr(
            f"file_path {FILE}",
            "file_block_start split",
            TEXT,
            "part = last AS has_feed",
        )
        .withColumn("position", F.monotonically_increasing_id())
    )


def _compute_split_metadata(
    physical_lines: DataFrame, header_on_first_line: bool
) -> DataFrame:
    """Compute file-level metadata for each input split. The windows process one row per split.

    ``shift`` is the offset from positions to line numbers, ``header`` is the file's header line,
    and ``fresh_start`` is the last definite record start before the split. ``leaves_open`` flags
    splits where a line ends inside a quoted field; if there are none, all records are single lines.
    """
    file_window = Window.partitionBy(FILE).orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_splits = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_header_candidate = F.lit(header_on_first_line) | ~_strip_line_ending(
        F.col(TEXT)
    ).rlike(BLANK)
    return (
        physical_lines.groupBy(FILE, "split")
        .agg(
            F.count("*").alias("lines"),
            F.max("position").alias("last"),
            F.min(F.when(is_header_candidate, F.col("position"))).alias("header"),
            F.max(F.when(_is_definite_record_start(), F.col("position"))).alias(
                "fresh_start"
            ),
            F.max(
                _has_unescaped_quote() & F.col(TEXT).rlike(_UNCLOSED_QUOTED_FIELD)
            ).alias("leaves_open"),
        )
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last"))
        .select(
            FILE,
            "split",
            "shift",
            "leaves_open",
            F.coalesce(
                F.min(F.expr("header + shift")).over(all_splits), F.lit(1)
            ).alias("header"),
            F.max(F.expr("fresh_start + shift"))
            .over(preceding_splits)
            .alias("fresh_start"),
        )
    )


def _has_unescaped_quote() -> Column:
    return F.col(TEXT).contains('"') & F.col(TEXT).rlike(_UNESCAPED_QUOTE)


def _is_definite_record_start() -> Column:
    """Flag quote lines that cannot close a field and therefore must start a record.

    Most records that contain quotes start with such a line.
    """
    return _has_unescaped_quote() & ~F.col(TEXT).rlike(_VALID_CLOSING_QUOTE)


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first`` line number.

    A field left open by a quote line counts only if the next quote line has a valid closing quote.
    Each quote line therefore sets, preserves or toggles the quote state, and the resulting state
    follows from the last value set and the parity of the toggles since. The state resets at each
    definite record start (``fresh_start``), which keeps the window partitions small.
    """
    split_window = Window.partitionBy(FILE, "split").orderBy(LINE)
    last_start_in_split = F.max(F.when(~F.col("closes"), F.col(LINE))).over(
        split_window
    )
    quote_lines = lines.filter(_has_unescaped_quote()).select(
        FILE,
        "split",
        LINE,
        "fresh_start",
        F.col(TEXT).rlike(_VALID_CLOSING_QUOTE).alias("closes"),
        F.col(TEXT).rlike(_UNCLOSED_QUOTED_FIELD).alias("opens"),
        F.concat(F.lit('"'), TEXT).rlike(_UNCLOSED_QUOTED_FIELD).alias("reopens"),
    )
    segment_window = Window.partitionBy(FILE, "fresh_start").orderBy(LINE)
    is_closed = F.lead("closes", default=False).over(segment_window)
    base_state = F.when(F.expr("opens = reopens"), F.expr("int(opens) + flips"))
    is_record_start = F.col("is_open") & ~F.lag("is_open", default=False).over(
        segment_window
    )
    return (
        quote_lines.withColumn(
            "fresh_start", F.coalesce(last_start_in_split, "fresh_start")
        )
        .withColumns({name: F.col(name) & is_closed for name in ("opens", "reopens")})
        .withColumn(
            "flips", F.count_if(F.expr("opens AND NOT reopens")).over(segment_window)
        )
        .withColumn("base", F.last(base_state, ignorenulls=True).over(segment_window))
        .withColumn("is_open", F.expr("(coalesce(base, 0) + flips) % 2 = 1"))
        .withColumns(
            {"begins": is_record_start, "closed_on": F.lead(LINE).over(segment_window)}
        )
        .withColumn(
            "first", F.max(F.when(F.col("begins"), F.col(LINE))).over(segment_window)
        )
        .filter("is_open")
        .selectExpr(
            FILE, "first", f"explode(sequence({LINE} + int(!begins), closed_on)) {LINE}"
        )
    )


def _merge_multiline_records(lines: DataFrame, line_mapping: DataFrame) -> DataFrame:
    line_text = F.concat(TEXT, F.expr(r"if(has_feed, '\n', '')")).alias(TEXT)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(LINE, line_text)))[TEXT], ""
    )
    merged = (
        lines.join(line_mapping, [FILE, LINE])
        .groupBy(FILE, F.col("first").alias(LINE))
        .agg(
            F.rtrim(record_text, F.lit("\n")).alias(TEXT),
            F.max(IS_HEADER).alias(IS_HEADER),
        )
    )
    return (
        lines.join(line_mapping, [FILE, LINE], "left_anti")
        .select(merged.columns)
        .union(merged)
    )


def _strip_line_ending(text: Column) -> Column:
    return F.rtrim(text, F.lit("\r"))
