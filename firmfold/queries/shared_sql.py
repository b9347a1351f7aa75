"""Shared CTEs and SQL expressions for the DuckDB reference queries.

The queries are deliberately naive. They generate every pair and use window functions freely, so
they share no optimisations with the Spark code they validate.
"""

from collections.abc import Sequence

WHITESPACE_CHARS = r"\p{Z}\x09-\x0D\x1C-\x1F\x{85}"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def cleaned_name(column: str = "tv_name_regulatized") -> str:
    return strip_whitespace(
        rf"regexp_replace(lower({column}), '[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]', '', 'g')"
    )


def cleaned_country(column: str = "tv_country_code") -> str:
    return strip_whitespace(f"upper({column})")


def cleaned_cte(cte_name: str, source: str, id_column: str = "unique_id") -> str:
    """Build a CTE of valid ``source`` rows, adding ``id`` and cleaned ``name`` and ``country``."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, {id_column} AS id, {cleaned_name()} AS name, {cleaned_country()} AS country
        FROM {source} WHERE name <> '' AND country <> '')"""


RECORDS = cleaned_cte("records", "company_records")
MENTIONS = cleaned_cte(
    "mentions", "(SELECT DISTINCT * FROM company_mentions)", "mention_id"
)

PAIR_COLUMNS = """l.id AS unique_id_l, r.id AS unique_id_r, l.name AS name_l, r.name AS name_r,
    l.country AS country_l, r.country AS country_r"""
PAIR_OUTPUT_COLUMNS = """name_l AS tv_name_regulatized_l, name_r AS tv_name_regulatized_r,
    country_l AS tv_country_code_l, country_r AS tv_country_code_r"""

SAME_COUNTRY = "l.country = r.country"
SAME_COUNTRY_PREFIX_2 = (
    f"{SAME_COUNTRY} AND substr(l.name, 1, 2) = substr(r.name, 1, 2)"
)
SAME_COUNTRY_PREFIX_3 = (
    f"{SAME_COUNTRY} AND substr(l.name, 1, 3) = substr(r.name, 1, 3)"
)


def pairs_where(condition: str) -> str:
    return f"""pairs AS (
        SELECT {PAIR_COLUMNS} FROM records l, records r WHERE l.id < r.id AND ({condition}))"""


SCORED = """scored AS (
    SELECT least(unique_id_l, unique_id_r) AS a, greatest(unique_id_l, unique_id_r) AS b,
        max(match_probability) AS score
    FROM pair_scores
    WHERE unique_id_l <> unique_id_r AND NOT isnan(match_probability)
        AND match_probability BETWEEN 0 AND 1
    GROUP BY ALL)"""

BOTH_IDS_IN_RECORDS = "a IN (SELECT id FROM records) AND b IN (SELECT id FROM records)"
EDGES = f"edges AS (SELECT * FROM scored WHERE score >= 0.5 AND {BOTH_IDS_IN_RECORDS})"

LISTED_PAIRS = f"""pairs AS (
    SELECT DISTINCT {PAIR_COLUMNS} FROM pair_scores s
    JOIN records l ON l.id = least(s.unique_id_l, s.unique_id_r)
    JOIN records r ON r.id = greatest(s.unique_id_l, s.unique_id_r)
    WHERE l.id < r.id)"""

VERDICTS = f"""verdicts AS (
    SELECT least(unique_id_l, unique_id_r) AS a, greatest(unique_id_l, unique_id_r) AS b,
        last(is_match ORDER BY reviewed_at, review_id) AS verdict, max(reviewed_at) AS decided_at,
        count(*) AS reviews, count(DISTINCT reviewer) AS reviewers,
        count(DISTINCT is_match) = 2 AS disputed
    FROM pair_reviews WHERE is_match IS NOT NULL AND a < b AND {BOTH_IDS_IN_RECORDS}
    GROUP BY a, b)"""

REVIEWED_PAIRS = f"""pairs AS (
    SELECT {PAIR_COLUMNS}, verdict FROM verdicts
    JOIN records l ON l.id = a JOIN records r ON r.id = b)"""


def _jaccard(left: str, right: str) -> str:
    return (
        f"len(list_intersect({left}, {right})) / len(list_distinct({left} || {right}))"
    )


def _encode_single_byte(side: str, unshared_code: int) -> str:
    encoded_char = f"chr(coalesce(list_position(shared, c) + 2, {unshared_code}))"
    return (
        f"array_to_string(list_transform(chars_{side}, lambda c: {encoded_char}), '')"
    )


# DuckDB's string distances operate on bytes, so each pair is first re-encoded with one byte per
# code point. This is exact as long as the two names share at most 125 distinct characters.
SIMILARITIES = f"""respelled AS MATERIALIZED (
    SELECT *, {_encode_single_byte("l", 1)} AS bytes_l, {_encode_single_byte("r", 2)} AS bytes_r
    FROM (
        SELECT *, string_split(name_l, '') AS chars_l, string_split(name_r, '') AS chars_r,
            list_intersect(chars_l, chars_r) AS shared,
            regexp_extract_all(name_l, '[^{WHITESPACE_CHARS}]+') AS words_l,
            regexp_extract_all(name_r, '[^{WHITESPACE_CHARS}]+') AS words_r
        FROM pairs)),
measured AS MATERIALIZED (
    SELECT * EXCLUDE (chars_l, chars_r, shared, words_l, words_r),
        jaro_similarity(bytes_l, bytes_r) AS jaro,
        len([n FOR n IN [1, 2, 3, 4] IF len(chars_l) >= n AND chars_l[:n] = chars_r[:n]]) AS head,
        CASE WHEN jaro > 7e-1 THEN jaro + head * 1e-1 * (1 - jaro) ELSE jaro END AS jaro_winkler,
        {_jaccard("chars_l", "chars_r")} AS jaccard_chars,
        {_jaccard("words_l", "words_r")} AS jaccard_tokens
    FROM respelled)"""


def name_level(
    jaro_winkler_cutoffs: Sequence[float] = (0.9, 0.85, 0.75),
    jaccard_cutoffs: Sequence[float] = (0.9, 0.8, 0.7),
    jaccard_column: str = "jaccard_chars",
) -> str:
    conditions = [
        "name_l = name_r",
        *(f"jaro_winkler >= {cutoff}e0" for cutoff in jaro_winkler_cutoffs),
        *(f"{jaccard_column} >= {cutoff}e0" for cutoff in jaccard_cutoffs),
    ]
    branches = (
        f"WHEN {cond} THEN {len(conditions) - i}" for i, cond in enumerate(conditions)
    )
    return f"CASE {' '.join(branches)} ELSE 0 END"


COMPARISON_VECTORS = f"""{SIMILARITIES},
graded AS (
    SELECT *, {name_level()} AS gamma_name, (country_l = country_r)::INT AS gamma_country,
        CASE WHEN substr(name_l, 1, 2) = substr(name_r, 1, 2) THEN 0 ELSE 2 END AS match_key
    FROM measured)"""

# Parameters of the hand-set model, as lists ordered by comparison level starting at 0.
NAME_M = f"[0.01, {'4e-2 / 6, ' * 6}0.95]::DOUBLE[]"
NAME_U = "[0.9207, 0.03, 0.02, 0.015, 0.01, 0.004, 0.0002, 0.0001]::DOUBLE[]"
COUNTRY_M = "[0.1, 0.9]::DOUBLE[]"
COUNTRY_U = "[0.98, 0.02]::DOUBLE[]"

MATCH_WEIGHTS = f"""{COMPARISON_VECTORS},
weighed AS (
    SELECT *, ({NAME_M})[gamma_name + 1] / ({NAME_U})[gamma_name + 1] AS bf_name,
        ({COUNTRY_M})[gamma_country + 1] / ({COUNTRY_U})[gamma_country + 1] AS bf_country,
        log2(1e-2 / 0.99 * bf_name * bf_country) AS match_weight,
        1 / (1 + pow(2, -match_weight)) AS match_probability
    FROM graded)"""


def components(edges: str = "(SELECT 0 AS layer, a, b FROM edges)") -> str:
    """Build the connected components CTEs.

    ``arcs`` holds the edges in both directions. ``labels`` maps each node to the smallest id in
    its component.
    """
    return f"""arcs AS MATERIALIZED (
        SELECT layer, a, b FROM {edges} UNION SELECT layer, b, a FROM {edges}),
    reached(layer, id, origin) AS (
        SELECT layer, a, a FROM arcs GROUP BY layer, a HAVING a <= min(b)
        UNION
        SELECT arcs.layer, b, origin FROM reached
        JOIN arcs ON arcs.layer = reached.layer AND a = id WHERE b > origin),
    labels AS (SELECT layer, id, min(origin) AS label FROM reached GROUP BY ALL)"""


MEMBERS = f"""{components()},
members AS (
    SELECT records.*, coalesce(label, id) AS cluster_id FROM records LEFT JOIN labels USING (id))"""

RESULT = """result AS (
    SELECT cluster_id, id AS unique_id, name AS tv_name_regulatized, country AS tv_country_code,
        first_value(name) OVER ranked AS representative_name,
        first_value(country) OVER ranked AS representative_country,
        row_number() OVER ranked = 1 AS is_representative
    FROM members WINDOW ranked AS (PARTITION BY cluster_id ORDER BY length(name) DESC, id))"""

THRESHOLDS = """thresholds AS (
    SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)"""

CONFUSION_METRICS = """count(*) FILTER (predicted AND verdict) AS true_positives,
    count(*) FILTER (predicted AND NOT verdict) AS false_positives,
    count(*) FILTER (NOT predicted AND verdict) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT verdict) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall"""
