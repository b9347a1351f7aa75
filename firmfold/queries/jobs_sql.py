"""DuckDB reference SQL for the end-to-end jobs that do not train a model."""

from firmfold.queries.shared_sql import (
    PAIR_COLUMNS,
    MEMBERS,
    MENTIONS,
    RECORDS,
    RESULT,
    SAME_COUNTRY,
    SAME_COUNTRY_PREFIX_3,
    SAME_COUNTRY_PREFIX_2,
    MATCH_WEIGHTS,
    cleaned_cte,
    pairs_where,
    build_query,
)


def _dedupe_ctes(blocking_condition: str, threshold: float) -> tuple[str, ...]:
    edges_cte = f"""edges AS (
        SELECT unique_id_l AS a, unique_id_r AS b FROM weighed
        WHERE match_probability >= {threshold})"""
    return pairs_where(blocking_condition), MATCH_WEIGHTS, edges_cte, MEMBERS, RESULT


_SELECT_RESULT = "SELECT * FROM result"

DEDUPE_GIVEN_MODEL = build_query(
    RECORDS, *_dedupe_ctes(SAME_COUNTRY, 0.5), _SELECT_RESULT
)

DEDUPE_STRICT_RESTARTABLE = build_query(
    RECORDS, *_dedupe_ctes(SAME_COUNTRY_PREFIX_3, 0.9), _SELECT_RESULT
)

DEDUPE_ACROSS_COUNTRIES = build_query(
    RECORDS,
    *_dedupe_ctes(
        f"{SAME_COUNTRY_PREFIX_2} OR substr(l.name, 1, 3) = substr(r.name, 1, 3)", 0.4
    ),
    _SELECT_RESULT,
)

DEDUPE_MENTIONS = build_query(
    MENTIONS,
    "records AS (SELECT *, min(id) OVER (PARTITION BY name, country) AS original FROM mentions)",
    f"""pairs AS (
        SELECT {PAIR_COLUMNS} FROM records l, records r
        WHERE l.id = l.original AND r.id = r.original AND l.id < r.id AND {SAME_COUNTRY_PREFIX_3})""",
    MATCH_WEIGHTS,
    """edges(a, b) AS (
        SELECT unique_id_l, unique_id_r FROM weighed WHERE match_probability >= 0.5
        UNION ALL SELECT original, id FROM records)""",
    MEMBERS,
    RESULT,
    _SELECT_RESULT,
)

UNKNOWN_COMPANIES = build_query(
    MENTIONS,
    cleaned_cte("known", "company_records"),
    "records AS (SELECT name, country, min(id) AS id, count(*) AS n FROM mentions GROUP BY ALL)",
    f"""pairs AS (
        SELECT {PAIR_COLUMNS}, false AS with_known FROM records l JOIN records r ON {SAME_COUNTRY_PREFIX_3}
        UNION ALL SELECT {PAIR_COLUMNS}, true FROM records l JOIN known r ON {SAME_COUNTRY_PREFIX_3})""",
    MATCH_WEIGHTS,
    "matches AS (SELECT * FROM weighed WHERE match_probability >= 0.5)",
    "edges(a, b) AS (SELECT unique_id_l, unique_id_r FROM matches WHERE NOT with_known)",
    MEMBERS,
    """SELECT cluster_id AS first_mention_id,
        first(name ORDER BY length(name) DESC, id) AS representative_name,
        first(country ORDER BY length(name) DESC, id) AS representative_country,
        sum(n)::BIGINT AS mentions, count(*) AS spellings
    FROM members GROUP BY 1
    HAVING NOT bool_or(id IN (SELECT unique_id_l FROM matches WHERE with_known))""",
)

RUN_SUMMARY = build_query(
    RECORDS,
    *_dedupe_ctes(SAME_COUNTRY, 0.5),
    """SELECT (SELECT count(*) FROM company_records) AS input_records, count(*) AS total_records,
        count(DISTINCT cluster_id) AS clusters,
        coalesce(total_records / nullif(clusters, 0), 0) AS avg_cluster_size, 5e-1 AS threshold
    FROM result""",
)

_CURRENT_RECORDS = """deciding AS (
    SELECT * FROM company_changes
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY changed_at DESC, change_id DESC) = 1),
current_records AS (
    SELECT unique_id, tv_name_regulatized, tv_country_code, change_id AS last_change_id
    FROM deciding WHERE NOT is_deleted
    UNION ALL
    SELECT unique_id, tv_name_regulatized, tv_country_code, NULL
    FROM company_records ANTI JOIN deciding USING (unique_id))"""

UPSERT_COMPANY_CHANGES = build_query(_CURRENT_RECORDS, "SELECT * FROM current_records")

DEDUPE_INCREMENTAL = build_query(
    _CURRENT_RECORDS,
    cleaned_cte("records", "current_records"),
    *_dedupe_ctes(SAME_COUNTRY_PREFIX_2, 0.5),
    _SELECT_RESULT,
)
