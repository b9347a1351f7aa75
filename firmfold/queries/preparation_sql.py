"""DuckDB reference SQL for the cleaning and data quality queries."""

from firmfold.queries.shared_sql import (
    MENTIONS,
    RECORDS,
    cleaned_country,
    cleaned_name,
    build_query,
    strip_whitespace,
)

CLEAN_RECORDS = build_query(
    RECORDS,
    "SELECT unique_id, name AS tv_name_regulatized, country AS tv_country_code FROM records",
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'

CLASSIFIED_CSV_LINES = rf"""parsed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM company_csv_lines),
headers AS (
    SELECT file_id, coalesce(fields, []) AS header,
        [c FOR c IN ['tv_name_regulatized', 'tv_country_code']
            IF NOT list_contains(coalesce(fields, []), c)] AS missing_columns
    FROM parsed WHERE is_header),
classified AS (
    SELECT *, CASE WHEN is_header THEN 'header'
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN fields IS NULL OR len(fields) > len(header) THEN 'malformed'
        WHEN len(fields) < len(header) THEN 'short' ELSE 'complete' END AS kind
    FROM parsed JOIN headers USING (file_id))"""

CSV_FILE_CHECK = build_query(
    CLASSIFIED_CSV_LINES,
    """SELECT file_id, len(missing_columns) = 0 AS accepted, missing_columns,
        count(*) FILTER (kind = 'complete') AS complete_records,
        count(*) FILTER (kind = 'short') AS short_records,
        count(*) FILTER (kind = 'malformed') AS malformed_records,
        count(*) FILTER (kind = 'blank') AS blank_records
    FROM classified GROUP BY file_id, missing_columns""",
)

REJECTED_MENTIONS = f"""
    SELECT DISTINCT mention_id, tv_name_regulatized, tv_country_code, source_system, document_ref,
        CASE WHEN coalesce({strip_whitespace("tv_name_regulatized")}, '') = '' THEN 'name_missing'
            WHEN {cleaned_name()} = '' THEN 'name_only_symbols'
            WHEN coalesce({cleaned_country()}, '') = '' THEN 'country_missing' END AS reason
    FROM company_mentions WHERE reason IS NOT NULL"""

REPEATED_COMPANY_IDS = build_query(
    RECORDS,
    """SELECT coalesce(company_id, '') AS company_id, count(*) AS records,
        count(DISTINCT (name, country)) AS variants, min(id) AS first_unique_id
    FROM records GROUP BY 1 HAVING count(*) > 1""",
)

DATA_QUALITY_PROFILE = build_query(
    f"""cells(source, column_name, raw, clean) AS (
        SELECT source_system, 'tv_name_regulatized', tv_name_regulatized, {cleaned_name()}
        FROM company_mentions
        UNION ALL
        SELECT source_system, 'tv_country_code', tv_country_code, {cleaned_country()}
        FROM company_mentions)""",
    """SELECT coalesce(source, '') AS source_system, column_name, count(*) AS row_count,
        count(*) FILTER (raw IS NULL) AS null_values, count(*) FILTER (clean = '') AS empty_values,
        count(*) FILTER (clean <> '' AND clean <> raw) AS changed_values,
        count(DISTINCT raw) AS distinct_raw, count(DISTINCT nullif(clean, '')) AS distinct_cleaned
    FROM cells GROUP BY 1, 2""",
)

COUNTRY_CODE_AUDIT = build_query(
    MENTIONS,
    """SELECT country AS tv_country_code, count(*) AS mentions,
        count(*) / sum(count(*)) OVER () AS share,
        count(DISTINCT mentions.tv_country_code) AS raw_spellings,
        regexp_full_match(country, '[A-Z]{2}') AS well_formed
    FROM mentions GROUP BY country""",
)

EXACT_DUPLICATE_GROUPS = build_query(
    RECORDS,
    """SELECT name AS tv_name_regulatized, country AS tv_country_code, count(*) AS records,
        min(id) AS first_unique_id, count(DISTINCT records.tv_name_regulatized) AS raw_spellings,
        count(DISTINCT source_system) AS sources
    FROM records GROUP BY name, country HAVING count(*) > 1""",
)
