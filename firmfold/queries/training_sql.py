"""DuckDB reference SQL for the training queries that do not use sampling."""

from firmfold.queries.shared_sql import (
    COUNTRY_M,
    COUNTRY_U,
    COMPARISON_VECTORS,
    LISTED_PAIRS,
    NAME_M,
    NAME_U,
    RECORDS,
    REVIEWED_PAIRS,
    SAME_COUNTRY,
    VERDICTS,
    pairs_where,
    build_query,
)

EXACT_AGREEMENT_RATES = build_query(
    RECORDS,
    """seen AS (
        SELECT l.name = r.name AS same_name, l.country = r.country AS same_country, count(*) AS n
        FROM records l JOIN records r ON l.id < r.id GROUP BY ALL)""",
    """cases(same_name, same_country) AS (
        VALUES (true, true), (true, false), (false, true), (false, false))""",
    """SELECT same_name, same_country, coalesce(n, 0) AS pairs, pairs / sum(n) OVER () AS share
    FROM cases LEFT JOIN seen USING (same_name, same_country)""",
)

_LEVELS = f"""levels AS (
    SELECT 'name' AS comparison, gamma::INT AS gamma, ({NAME_M})[gamma + 1] AS m,
        ({NAME_U})[gamma + 1] AS u
    FROM range(8) t(gamma)
    UNION ALL
    SELECT 'country', gamma::INT, ({COUNTRY_M})[gamma + 1], ({COUNTRY_U})[gamma + 1]
    FROM range(2) t(gamma))"""

_LEVEL_CONDITION = (
    "gamma = CASE comparison WHEN 'name' THEN gamma_name ELSE gamma_country END"
)


def _em_iteration_ctes(comparison_names: str) -> str:
    """Build the EM CTEs. ``fitted`` has one row per iteration, trained comparison and level."""
    return f"""{_LEVELS},
    patterns AS MATERIALIZED (
        SELECT gamma_name, gamma_country, count(*) AS n FROM graded GROUP BY ALL),
    fitted(iteration, comparison, gamma, m, u, match_share, converged) AS (
        SELECT 0, comparison, gamma, m, u, 1e-2, false FROM levels WHERE comparison IN ({comparison_names})
        UNION ALL (
            WITH expected AS (
                SELECT gamma_name, gamma_country, n, n * match_share * product(m)
                    / (match_share * product(m) + (1 - match_share) * product(u)) AS matches
                FROM patterns JOIN fitted ON {_LEVEL_CONDITION}
                WHERE iteration < 50 AND NOT converged
                GROUP BY gamma_name, gamma_country, n, match_share),
            updated AS (
                SELECT fitted.*, sum(matches) / sum(n) AS new_share,
                    coalesce(sum(matches) FILTER ({_LEVEL_CONDITION}), 0) / sum(matches) AS new_m
                FROM fitted, expected GROUP BY ALL)
            SELECT iteration + 1, comparison, gamma, new_m, u, new_share,
                max(greatest(abs(new_m - m), abs(new_share - match_share))) OVER () < 1e-4
            FROM updated))"""


_IS_LAST_ITERATION = "iteration = (SELECT max(iteration) FROM fitted) AND iteration > 0"

EM_NAME_HISTORY = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY),
    COMPARISON_VECTORS,
    _em_iteration_ctes("'name'"),
    """SELECT iteration AS em_round, gamma AS gamma_name, m, match_share, converged
    FROM fitted WHERE iteration > 0""",
)

EM_COUNTRY_SESSION = build_query(
    RECORDS,
    pairs_where("substr(l.name, 1, 3) = substr(r.name, 1, 3)"),
    "graded AS (SELECT 0 AS gamma_name, (country_l = country_r)::INT AS gamma_country FROM pairs)",
    _em_iteration_ctes("'country'"),
    f"""SELECT gamma AS gamma_country, coalesce(n, 0) AS pairs, m, match_share,
        iteration AS rounds, converged
    FROM fitted LEFT JOIN patterns ON patterns.gamma_country = gamma WHERE {_IS_LAST_ITERATION}""",
)

EM_JOINT_LISTED_PAIRS = build_query(
    RECORDS,
    LISTED_PAIRS,
    COMPARISON_VECTORS,
    _em_iteration_ctes("'name', 'country'"),
    f"""SELECT comparison, gamma, m, match_share, iteration AS rounds, converged
    FROM fitted WHERE {_IS_LAST_ITERATION}""",
)

M_FROM_REVIEWS = build_query(
    RECORDS,
    VERDICTS,
    REVIEWED_PAIRS,
    COMPARISON_VECTORS,
    _LEVELS,
    f"""SELECT comparison, gamma, count(verdict) AS matches,
        count(verdict) / nullif(sum(count(verdict)) OVER (PARTITION BY comparison), 0) AS m
    FROM levels LEFT JOIN graded ON verdict AND {_LEVEL_CONDITION} GROUP BY 1, 2""",
)
