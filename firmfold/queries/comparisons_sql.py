"""DuckDB reference SQL for the similarity and comparison level queries."""

from firmfold.queries.shared_sql import (
    COMPARISON_VECTORS,
    LISTED_PAIRS,
    SIMILARITIES,
    RECORDS,
    REVIEWED_PAIRS,
    SAME_COUNTRY,
    SAME_COUNTRY_PREFIX_2,
    VERDICTS,
    name_level,
    pairs_where,
    build_query,
)


def _listed_pairs_query(columns: str) -> str:
    final_select = f"SELECT unique_id_l, unique_id_r, {columns} FROM graded"
    return build_query(RECORDS, LISTED_PAIRS, COMPARISON_VECTORS, final_select)


NAME_JARO_WINKLER = _listed_pairs_query("jaro, jaro_winkler")

NAME_JACCARD = _listed_pairs_query("jaccard_chars, jaccard_tokens")

COMPARISON_LEVELS = _listed_pairs_query("gamma_name, gamma_country")

TEMPLATE_NAME_LEVEL = name_level((0.85, 0.7), (0.6,))

COMPARISON_LEVELS_TEMPLATE = _listed_pairs_query(
    f"""{TEMPLATE_NAME_LEVEL} AS gamma_name,
    ['All other comparisons', 'Jaccard >= 0.60', 'Jaro-Winkler >= 0.70', 'Jaro-Winkler >= 0.85',
        'Exact match'][{TEMPLATE_NAME_LEVEL} + 1] AS name_label,
    gamma_country, ['Different country', 'Exact match'][gamma_country + 1] AS country_label"""
)

LEVEL_HISTOGRAM = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY),
    COMPARISON_VECTORS,
    """SELECT match_key, gamma_name, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share
    FROM graded GROUP BY 1, 2""",
)

LEVEL_SHIFT_TOKEN_JACCARD = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY_PREFIX_2),
    SIMILARITIES,
    f"""SELECT {name_level()} AS gamma_chars,
        {name_level(jaccard_column="jaccard_tokens")} AS gamma_tokens, count(*) AS pairs
    FROM measured GROUP BY 1, 2""",
)

REVIEW_VERDICTS = build_query(
    RECORDS,
    VERDICTS,
    "SELECT a AS unique_id_l, b AS unique_id_r, * EXCLUDE (a, b) FROM verdicts",
)

SIMILARITY_CUTOFF_REVIEW = build_query(
    RECORDS,
    VERDICTS,
    REVIEWED_PAIRS,
    SIMILARITIES,
    """judged AS (
        SELECT measure, cutoff, verdict, cutoff <= CASE measure
            WHEN 'jaro_winkler' THEN jaro_winkler WHEN 'jaccard_chars' THEN jaccard_chars
            ELSE jaccard_tokens END AS reached
        FROM (SELECT unnest(['jaro_winkler', 'jaccard_chars', 'jaccard_tokens']) AS measure)
        JOIN (SELECT unnest([0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[]) AS cutoff) ON true
        LEFT JOIN measured ON true)""",
    """SELECT measure, cutoff, count(*) FILTER (reached AND verdict) AS matches,
        count(*) FILTER (reached AND NOT verdict) AS non_matches,
        matches / nullif(matches + non_matches, 0) AS match_precision,
        matches / nullif(count(*) FILTER (verdict), 0) AS match_recall
    FROM judged GROUP BY 1, 2""",
)
