"""DuckDB reference SQL for the candidate pair and blocking queries."""

from firmfold.queries.shared_sql import (
    SIMILARITIES,
    MENTIONS,
    RECORDS,
    REVIEWED_PAIRS,
    SAME_COUNTRY,
    SAME_COUNTRY_PREFIX_2,
    PAIR_OUTPUT_COLUMNS,
    WHITESPACE_CHARS,
    VERDICTS,
    pairs_where,
    build_query,
)

_EDIT_DISTANCE = "levenshtein(bytes_l, bytes_r)"
_SAME_PREFIX_2 = "substr(name_l, 1, 2) = substr(name_r, 1, 2)"
_SAME_PREFIX_3 = "substr(name_l, 1, 3) = substr(name_r, 1, 3)"

CANDIDATE_PAIRS_PRIMARY = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY_PREFIX_2),
    f"SELECT unique_id_l, unique_id_r, {PAIR_OUTPUT_COLUMNS}, {_SAME_PREFIX_3} AS in_second_rule FROM pairs",
)

CANDIDATE_PAIRS_TEMPLATE = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY),
    SIMILARITIES,
    f"""SELECT unique_id_l, unique_id_r,
        CASE WHEN {_SAME_PREFIX_2} THEN 0 WHEN {_SAME_PREFIX_3} THEN 1 WHEN {_EDIT_DISTANCE} <= 3 THEN 2 END
            AS match_key
    FROM measured WHERE match_key IS NOT NULL""",
)

NEAR_SPELLING_PAIRS = build_query(
    RECORDS,
    pairs_where(f"{SAME_COUNTRY} AND l.name <> r.name"),
    SIMILARITIES,
    f"""SELECT country_l AS tv_country_code, least(measured.name_l, measured.name_r) AS name_l,
        greatest(measured.name_l, measured.name_r) AS name_r, {_EDIT_DISTANCE}::INT AS edit_distance,
        count(*) AS record_pairs
    FROM measured WHERE {_EDIT_DISTANCE} <= 3 GROUP BY 1, 2, 3, 4""",
)

SHARED_WORD_PAIRS = build_query(
    MENTIONS,
    f"""names AS (
        SELECT name, country, list_distinct(regexp_extract_all(name, '[^{WHITESPACE_CHARS}]+')) AS words
        FROM mentions GROUP BY name, country)""",
    """SELECT l.country AS tv_country_code, l.name AS name_l, r.name AS name_r,
        len(list_intersect(l.words, r.words)) / len(list_distinct(l.words || r.words))
            AS jaccard_tokens
    FROM names l JOIN names r ON l.country = r.country AND l.name < r.name
    WHERE jaccard_tokens >= 7e-1""",
)

_MENTION_BLOCKS = """rules(match_key, width) AS (VALUES (0, 2), (1, 3), (2, 0)),
blocks AS (
    SELECT match_key, country, substr(name, 1, width) AS prefix, count(*) AS n,
        n * (n - 1) // 2 AS pairs
    FROM rules, mentions GROUP BY 1, 2, 3)"""

BLOCKING_RULE_REPORT = build_query(
    MENTIONS,
    _MENTION_BLOCKS,
    """totals AS (
        SELECT match_key, count(n) AS blocks, coalesce(sum(pairs), 0)::BIGINT AS pairs
        FROM rules LEFT JOIN blocks USING (match_key) GROUP BY 1)""",
    """SELECT *,
        CASE match_key WHEN 0 THEN pairs WHEN 1 THEN 0
            ELSE pairs - (SELECT pairs FROM totals WHERE match_key = 0) END AS new_pairs,
        coalesce(pairs / (SELECT nullif(count(*) * (count(*) - 1) // 2, 0) FROM mentions), 0)
            AS share,
        pairs * 200 < (SELECT greatest(count(*) * (count(*) - 1), 1) FROM mentions)
            AS under_one_percent
    FROM totals""",
)

SETTINGS_COST_CHECK = build_query(
    MENTIONS,
    "names AS (SELECT name, country, count(*) AS n FROM mentions GROUP BY ALL)",
    """pairs AS (
        SELECT l.name AS name_l, r.name AS name_r,
            CASE WHEN l.name = r.name THEN l.n * (l.n - 1) // 2 ELSE l.n * r.n END AS n
        FROM names l JOIN names r ON l.country = r.country AND l.name <= r.name)""",
    SIMILARITIES,
    f"""admitted AS (
        SELECT n, [{_SAME_PREFIX_2}, {_SAME_PREFIX_3}, {_EDIT_DISTANCE} <= 3] AS by_rule FROM measured)""",
    """totals AS (
        SELECT rule::INT AS match_key,
            coalesce(sum(n) FILTER (by_rule[rule + 1]), 0)::BIGINT AS pairs,
            coalesce(sum(n) FILTER (list_position(by_rule, true) = rule + 1), 0)::BIGINT
                AS new_pairs,
            coalesce(sum(n) FILTER (list_position(by_rule, true) <= rule + 1), 0)::BIGINT
                AS total_pairs
        FROM range(3) rules(rule) LEFT JOIN admitted ON true GROUP BY 1)""",
    """SELECT *,
        coalesce(total_pairs / (SELECT nullif(count(*) * (count(*) - 1) // 2, 0) FROM mentions), 0)
            AS total_share,
        total_pairs * 200 < (SELECT greatest(count(*) * (count(*) - 1), 1) FROM mentions)
            AS under_one_percent
    FROM totals""",
)

LARGEST_BLOCKS = build_query(
    MENTIONS,
    _MENTION_BLOCKS,
    """SELECT match_key,
        row_number() OVER (PARTITION BY match_key ORDER BY n DESC, country, prefix)::INT
            AS size_rank,
        country AS tv_country_code, prefix, n AS mentions, pairs,
        coalesce(pairs / nullif(sum(pairs) OVER (PARTITION BY match_key), 0), 0) AS pair_share
    FROM blocks QUALIFY size_rank <= 20""",
)

PREFIX_LENGTH_ADVICE = build_query(
    RECORDS,
    """blocks AS (
        SELECT country, width::INT AS prefix_length, count(*) AS n
        FROM records, range(1, 6) widths(width) GROUP BY 1, 2, substr(name, 1, width))""",
    """lengths AS (
        SELECT country AS tv_country_code, prefix_length, sum(n * (n - 1) // 2)::BIGINT AS pairs,
            pairs / (sum(n) * (sum(n) - 1) // 2) AS share, max(n) AS largest_block
        FROM blocks GROUP BY 1, 2 HAVING sum(n) > 1)""",
    """SELECT *, share < 0.01 AND coalesce(lag(share) OVER shorter, 1) >= 0.01 AS advised
    FROM lengths WINDOW shorter AS (PARTITION BY tv_country_code ORDER BY prefix_length)""",
)

BLOCKING_RECALL = build_query(
    RECORDS,
    VERDICTS,
    REVIEWED_PAIRS,
    SIMILARITIES,
    "rules AS (SELECT unnest(['prefix2', 'prefix3', 'edit3', 'country']) AS rule_name)",
    f"""judged AS (
        SELECT rule_name, verdict, country_l = country_r AND CASE rule_name
            WHEN 'prefix2' THEN {_SAME_PREFIX_2} WHEN 'prefix3' THEN {_SAME_PREFIX_3}
            WHEN 'edit3' THEN {_EDIT_DISTANCE} <= 3 ELSE true END AS admitted
        FROM rules LEFT JOIN measured ON true)""",
    """SELECT rule_name, count(*) FILTER (verdict AND admitted) AS matches_kept,
        count(*) FILTER (verdict AND NOT admitted) AS matches_lost,
        count(*) FILTER (NOT verdict AND admitted) AS non_matches_kept,
        matches_kept / nullif(matches_kept + matches_lost, 0) AS match_recall
    FROM judged GROUP BY 1""",
)

CROSS_COUNTRY_NAMESAKES = build_query(
    MENTIONS,
    "spellings AS (SELECT name, country, count(*) AS n FROM mentions GROUP BY ALL)",
    """SELECT name AS tv_name_regulatized, list(country ORDER BY country) AS countries,
        sum(n)::BIGINT AS mentions, first(country ORDER BY n DESC, country) AS main_country,
        ((sum(n) * sum(n) - sum(n * n)) // 2)::BIGINT AS missed_pairs
    FROM spellings GROUP BY 1 HAVING count(*) > 1""",
)
