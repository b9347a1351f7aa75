"""DuckDB reference SQL for the cluster queries."""

from firmfold.queries.shared_sql import (
    BOTH_IDS_IN_RECORDS,
    CONFUSION_METRICS,
    EDGES,
    COMPARISON_VECTORS,
    MEMBERS,
    MENTIONS,
    RECORDS,
    RESULT,
    SCORED,
    THRESHOLDS,
    VERDICTS,
    components,
    build_query,
)

_CLUSTER_CTES = (RECORDS, SCORED, EDGES, MEMBERS)
_REPRESENTATIVE_ORDER = "ORDER BY length(name) DESC, id"
_CLUSTER_SIZES = (
    "sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM members GROUP BY 1)"
)
_LEGACY_MEMBERS = """members AS (
    SELECT * FROM records JOIN legacy_clusters USING (unique_id) WHERE cluster_id IS NOT NULL)"""
_THRESHOLD_LAYER_CTES = (
    RECORDS,
    SCORED,
    THRESHOLDS,
    f"""layered AS (
        SELECT threshold AS layer, a, b FROM thresholds, scored
        WHERE score >= threshold AND {BOTH_IDS_IN_RECORDS})""",
    components("layered"),
    """layers AS (
        SELECT threshold, records.id, coalesce(label, records.id) AS cluster_id,
            count(*) OVER (PARTITION BY threshold, cluster_id) AS cluster_size
        FROM thresholds JOIN records ON true
        LEFT JOIN labels ON layer = threshold AND labels.id = records.id)""",
)

CLUSTER_RECORDS = build_query(
    *_CLUSTER_CTES, "SELECT unique_id, cluster_id FROM members"
)

CLUSTER_MATCHED_ONLY = build_query(
    SCORED,
    "edges AS (SELECT * FROM scored WHERE score >= 0.5)",
    components(),
    """SELECT id AS unique_id, label AS cluster_id,
        count(*) OVER (PARTITION BY label) AS cluster_size
    FROM labels""",
)

CLUSTER_TEXT_IDS = build_query(
    RECORDS,
    SCORED,
    "holders AS (SELECT * FROM records WHERE company_id <> '')",
    """edges AS (
        SELECT l.company_id AS a, r.company_id AS b FROM scored
        JOIN holders l ON l.id = scored.a JOIN holders r ON r.id = scored.b WHERE score >= 0.5)""",
    components(),
    """SELECT DISTINCT company_id, coalesce(label, company_id) AS cluster_id
    FROM holders LEFT JOIN labels ON labels.id = company_id""",
)

ATTACH_REPRESENTATIVES = build_query(
    RECORDS, _LEGACY_MEMBERS, RESULT, "SELECT * FROM result"
)

ANALYZE_RESULT_CSV = build_query(
    RECORDS,
    _LEGACY_MEMBERS,
    _CLUSTER_SIZES,
    """SELECT count(*) AS total_records, count(DISTINCT cluster_id) AS clusters,
        clusters AS representatives,
        coalesce(total_records / nullif(clusters, 0), 0) AS avg_cluster_size,
        coalesce(max(cluster_size), 0) AS max_cluster_size,
        coalesce(sum(length(name)), 0)::BIGINT AS name_characters
    FROM members JOIN sizes USING (cluster_id)""",
)

THRESHOLD_SWEEP = build_query(
    *_THRESHOLD_LAYER_CTES,
    """SELECT threshold, (SELECT count(*) FROM layered WHERE layer = threshold) AS edges,
        count(DISTINCT cluster_id) AS clusters, count(*) FILTER (cluster_size = 1) AS singletons,
        coalesce(max(cluster_size), 0) AS largest_cluster,
        coalesce(count(id) / nullif(clusters, 0), 0) AS avg_cluster_size
    FROM thresholds LEFT JOIN layers USING (threshold) GROUP BY 1""",
)

CLUSTER_SIZE_DISTRIBUTION = build_query(
    *_CLUSTER_CTES,
    _CLUSTER_SIZES,
    """SELECT cluster_size, count(*) AS clusters, cluster_size * count(*) AS records,
        sum(sum(cluster_size)) OVER (ORDER BY cluster_size DESC) / sum(sum(cluster_size)) OVER ()
            AS share_at_or_above,
        min(cluster_id) AS example_cluster_id
    FROM sizes GROUP BY 1""",
)

DEDUPLICATED_COMPANIES = build_query(
    *_CLUSTER_CTES,
    f"""SELECT cluster_id, first(id {_REPRESENTATIVE_ORDER}) AS representative_id,
        first(name {_REPRESENTATIVE_ORDER}) AS representative_name,
        first(country {_REPRESENTATIVE_ORDER}) AS representative_country,
        first(tv_name_regulatized {_REPRESENTATIVE_ORDER}) AS display_name, count(*) AS cluster_size,
        count(DISTINCT name) AS distinct_names, count(DISTINCT country) AS distinct_countries,
        count(DISTINCT source_system) AS sources
    FROM members GROUP BY 1""",
)

COMPANY_ALIAS_DIRECTORY = build_query(
    *_CLUSTER_CTES,
    MENTIONS,
    "shares AS (SELECT name, country, cluster_id, count(*) AS n FROM members GROUP BY ALL)",
    """aliases AS (
        SELECT name, country, first(cluster_id ORDER BY n DESC, cluster_id) AS cluster_id,
            count(*) AS clusters, sum(n)::BIGINT AS records
        FROM shares GROUP BY 1, 2)""",
    f"""leaders AS (
        SELECT cluster_id, first(name {_REPRESENTATIVE_ORDER}) AS representative_name
        FROM members GROUP BY 1)""",
    "uses AS (SELECT name, country, count(*) AS n FROM mentions GROUP BY ALL)",
    """SELECT name AS tv_name_regulatized, country AS tv_country_code, cluster_id,
        representative_name, clusters, records, coalesce(n, 0) AS mentions
    FROM aliases JOIN leaders USING (cluster_id) LEFT JOIN uses USING (name, country)""",
)

CLUSTER_COHESION = build_query(
    *_CLUSTER_CTES,
    _CLUSTER_SIZES,
    """SELECT l.cluster_id, cluster_size, count(*) FILTER (score >= 0.5) AS edges,
        edges / (cluster_size * (cluster_size - 1) // 2) AS density,
        min(score) FILTER (score >= 0.5) AS min_score,
        avg(score) FILTER (score >= 0.5) AS avg_score,
        count(*) FILTER (score < 0.5) AS rejected_pairs
    FROM scored JOIN members l ON l.id = a JOIN members r ON r.id = b
    JOIN sizes ON sizes.cluster_id = l.cluster_id
    WHERE l.cluster_id = r.cluster_id GROUP BY 1, 2""",
)

HUB_RECORDS = build_query(
    *_CLUSTER_CTES,
    """hubs AS (
        SELECT a AS id, count(*) AS partners FROM arcs GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100)""",
    """triangles AS (
        SELECT x.a AS id, count(*) AS n FROM edges
        JOIN arcs x ON x.b = edges.a JOIN arcs y ON y.b = edges.b AND y.a = x.a GROUP BY 1)""",
    """SELECT unique_id, name AS tv_name_regulatized, country AS tv_country_code, partners,
        coalesce(n, 0) AS linked_partner_pairs,
        linked_partner_pairs / nullif(partners * (partners - 1) // 2, 0) AS closure
    FROM hubs JOIN records USING (id) LEFT JOIN triangles USING (id)""",
)

CLUSTER_BRIDGES = build_query(
    *_CLUSTER_CTES,
    _CLUSTER_SIZES,
    """left_side(cut_a, cut_b, node) AS (
        SELECT a, b, a FROM edges
        UNION
        SELECT cut_a, cut_b, b FROM left_side JOIN arcs ON a = node
        WHERE NOT (a = cut_a AND b = cut_b))""",
    """cuts AS (
        SELECT cut_a AS a, cut_b AS b, count(*) AS side_l FROM left_side
        GROUP BY 1, 2 HAVING NOT bool_or(node = cut_b))""",
    """SELECT a AS unique_id_l, b AS unique_id_r, cluster_id, score AS match_probability, side_l,
        cluster_size - side_l AS side_r
    FROM cuts JOIN edges USING (a, b) JOIN members ON id = a JOIN sizes USING (cluster_id)""",
)

CHAIN_DEPTH = build_query(
    *_CLUSTER_CTES,
    f"""roots AS (
        SELECT cluster_id, first(id {_REPRESENTATIVE_ORDER}) AS root, count(*) AS size
        FROM members GROUP BY 1)""",
    """walks(cluster_id, root, size, node, hops) AS (
        SELECT cluster_id, root, size, root, 0 FROM roots
        UNION
        SELECT cluster_id, root, size, b, hops + 1 FROM walks JOIN arcs ON a = node
        WHERE hops < size)""",
    """SELECT node AS unique_id, cluster_id, root AS representative_id, min(hops) AS hops
    FROM walks GROUP BY 1, 2, 3""",
)

WEAK_CLUSTER_MEMBERS = build_query(
    RECORDS,
    _LEGACY_MEMBERS,
    RESULT,
    "pairs(cluster_id, unique_id, name_l, country_l, name_r, country_r) AS (SELECT * FROM result)",
    COMPARISON_VECTORS,
    """SELECT unique_id, cluster_id, name_l AS tv_name_regulatized, name_r AS representative_name,
        jaro_winkler, gamma_name, gamma_country
    FROM graded WHERE gamma_name < 4 OR gamma_country = 0""",
)

CLUSTER_ACCURACY = build_query(
    *_CLUSTER_CTES,
    VERDICTS,
    """groupings AS (
        SELECT 'current' AS kind, unique_id, cluster_id FROM members
        UNION ALL SELECT 'legacy', unique_id, cluster_id FROM legacy_clusters)""",
    """judged AS (
        SELECT clustering, verdict, coalesce(l.cluster_id = r.cluster_id, false) AS predicted
        FROM (SELECT unnest(['current', 'legacy']) AS clustering) LEFT JOIN verdicts ON true
        LEFT JOIN groupings l ON l.kind = clustering AND l.unique_id = a
        LEFT JOIN groupings r ON r.kind = clustering AND r.unique_id = b)""",
    f"SELECT clustering, {CONFUSION_METRICS} FROM judged GROUP BY 1",
)

CLUSTER_CHANGES = build_query(
    *_CLUSTER_CTES,
    """shared AS (
        SELECT earlier.cluster_id AS legacy_cluster_id, members.cluster_id,
            count(*) AS shared_records
        FROM members JOIN legacy_clusters earlier USING (unique_id)
        WHERE earlier.cluster_id IS NOT NULL GROUP BY 1, 2)""",
    """SELECT *, ['same', 'split', 'merged', 'mixed'][1
            + (count(*) OVER (PARTITION BY legacy_cluster_id) > 1)::INT
            + (count(*) OVER (PARTITION BY cluster_id) > 1)::INT * 2] AS change_kind,
        row_number() OVER (PARTITION BY legacy_cluster_id ORDER BY shared_records DESC, cluster_id)
            = 1 AS is_successor
    FROM shared""",
)

CLUSTER_WITH_REVIEWS = build_query(
    RECORDS,
    SCORED,
    VERDICTS,
    f"""edges AS (
        SELECT a, b FROM scored FULL JOIN verdicts USING (a, b)
        WHERE coalesce(verdict, score >= 0.5) AND {BOTH_IDS_IN_RECORDS})""",
    MEMBERS,
    """conflicts AS (
        SELECT unnest([a, b]) AS id FROM verdicts
        JOIN members l ON l.id = a JOIN members r ON r.id = b
        WHERE NOT verdict AND l.cluster_id = r.cluster_id)""",
    "SELECT unique_id, cluster_id, id IN (SELECT id FROM conflicts) AS has_conflict FROM members",
)

SPLIT_OVERSIZED_CLUSTERS = build_query(
    *_THRESHOLD_LAYER_CTES,
    """SELECT id AS unique_id, cluster_id, cluster_size, threshold FROM layers
    WHERE threshold >= 0.5 AND (cluster_size <= 10 OR threshold = 9e-1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY threshold) = 1""",
)
