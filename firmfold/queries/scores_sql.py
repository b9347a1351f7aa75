"""DuckDB reference SQL for the scoring queries that do not require training."""

from firmfold.queries.shared_sql import (
    PAIR_COLUMNS,
    CONFUSION_METRICS,
    EDGES,
    LISTED_PAIRS,
    RECORDS,
    REVIEWED_PAIRS,
    SAME_COUNTRY,
    SAME_COUNTRY_PREFIX_2,
    SCORED,
    PAIR_OUTPUT_COLUMNS,
    THRESHOLDS,
    VERDICTS,
    MATCH_WEIGHTS,
    pairs_where,
    build_query,
)

SCORE_PAIRS = build_query(
    RECORDS,
    pairs_where(SAME_COUNTRY),
    MATCH_WEIGHTS,
    f"""SELECT unique_id_l, unique_id_r, {PAIR_OUTPUT_COLUMNS}, match_key, gamma_name, gamma_country,
        match_weight, match_probability
    FROM weighed WHERE match_probability >= 0.5""",
)

EXPLAIN_PAIR_SCORES = build_query(
    RECORDS,
    LISTED_PAIRS,
    MATCH_WEIGHTS,
    """SELECT unique_id_l, unique_id_r, gamma_name, gamma_country, bf_name, bf_country,
        match_weight, match_probability
    FROM weighed""",
)

BEST_MATCH_PER_RECORD = build_query(
    RECORDS,
    f"pairs AS (SELECT {PAIR_COLUMNS} FROM records l, records r WHERE l.id <> r.id AND {SAME_COUNTRY_PREFIX_2})",
    MATCH_WEIGHTS,
    """SELECT id AS unique_id, count(unique_id_r) OVER (PARTITION BY id) AS candidates,
        unique_id_r AS best_id, gamma_name, match_probability
    FROM records LEFT JOIN weighed ON unique_id_l = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_probability DESC, best_id) = 1""",
)

MATCH_EDGES = build_query(
    SCORED,
    """SELECT a AS unique_id_l, b AS unique_id_r, score AS match_probability
    FROM scored WHERE score >= 0.5""",
)

SCORE_HISTOGRAM = build_query(
    SCORED,
    """SELECT bin::INT AS bin, bin / 20 AS lower_bound, count(score) AS pairs,
        (sum(count(score)) OVER (ORDER BY bins.bin DESC))::BIGINT AS pairs_at_or_above
    FROM range(20) bins(bin) LEFT JOIN scored ON least(floor(score * 20), 19) = bin
    GROUP BY bins.bin""",
)

THRESHOLD_PRECISION_RECALL = build_query(
    RECORDS,
    SCORED,
    VERDICTS,
    THRESHOLDS,
    """judged AS (
        SELECT threshold, verdict, coalesce(score >= threshold, false) AS predicted
        FROM thresholds LEFT JOIN (verdicts LEFT JOIN scored USING (a, b)) ON true)""",
    f"SELECT threshold, {CONFUSION_METRICS} FROM judged GROUP BY 1",
)

SCORE_CALIBRATION = build_query(
    RECORDS,
    SCORED,
    VERDICTS,
    """SELECT least(floor(score * 10), 9)::INT AS bin, count(*) AS reviewed_pairs,
        avg(score) AS mean_score, count(*) FILTER (verdict) / count(*) AS confirmed_share
    FROM scored JOIN verdicts USING (a, b) GROUP BY 1""",
)

MODEL_ERRORS = build_query(
    RECORDS,
    VERDICTS,
    REVIEWED_PAIRS,
    MATCH_WEIGHTS,
    """judged AS (
        SELECT *, country_l = country_r AND name_l[:3] = name_r[:3] AS candidate FROM weighed)""",
    f"""SELECT unique_id_l, unique_id_r, {PAIR_OUTPUT_COLUMNS}, gamma_name, gamma_country,
        match_probability,
        CASE WHEN NOT verdict THEN 'false_match' WHEN candidate THEN 'below_threshold'
            ELSE 'not_a_candidate' END AS cause
    FROM judged WHERE verdict <> (candidate AND match_probability >= 0.5)""",
)

REVIEW_QUEUE = build_query(
    RECORDS,
    SCORED,
    VERDICTS,
    f"""undecided AS (
        SELECT {PAIR_COLUMNS}, score FROM scored ANTI JOIN verdicts USING (a, b)
        JOIN records l ON l.id = a JOIN records r ON r.id = b)""",
    f"""SELECT row_number() OVER (ORDER BY abs(score - 0.5), unique_id_l, unique_id_r)::INT
            AS queue_rank,
        unique_id_l, unique_id_r, {PAIR_OUTPUT_COLUMNS}, score AS match_probability
    FROM undecided QUALIFY queue_rank <= 1000""",
)

MATCH_RATE_BY_COUNTRY = build_query(
    RECORDS,
    SCORED,
    EDGES,
    """flagged AS (
        SELECT country, count(*) OVER (PARTITION BY country, substr(name, 1, 2)) > 1 AS blocked,
            id IN (SELECT a FROM edges UNION SELECT b FROM edges) AS linked
        FROM records)""",
    """SELECT country AS tv_country_code, count(*) AS records,
        count(*) FILTER (blocked) AS with_candidate, count(*) FILTER (linked) AS "matched",
        count(*) FILTER (linked AND NOT blocked) AS matched_without_candidate,
        count(*) FILTER (linked) / count(*) AS match_rate
    FROM flagged GROUP BY 1""",
)
