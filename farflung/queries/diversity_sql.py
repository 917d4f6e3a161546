"""DuckDB SQL for the diverse subset reports. These queries compare all pairs, so they only suit small tables."""

from farflung.queries.distances_sql import pairs_of, valid_points_sql

_FEATURES = f"({valid_points_sql('feature_points', 32)})"

# Extends a WITH clause that defines ``candidates`` and all their ``pairs``, adding 16 ``picks`` and their ``score``.
_GREEDY_PICKS_CTE = """
    ranked AS MATERIALIZED (
        SELECT point_id, neighbor_id, row_number() OVER (ORDER BY squared DESC, point_id, neighbor_id) AS place
        FROM (FROM pairs WHERE point_id < neighbor_id ORDER BY squared DESC, point_id, neighbor_id
              LIMIT (SELECT 16 * count(*) FROM candidates))),
    taken(ids) AS (
        SELECT []::BIGINT[] UNION ALL
        SELECT ids || arg_min([point_id, neighbor_id], place) FROM taken, ranked
        WHERE len(ids) < 16 AND NOT list_has_any(ids, [point_id, neighbor_id]) GROUP BY ids),
    picks AS MATERIALIZED (
        SELECT generate_subscripts(ids, 1)::INT AS pick_no, unnest(ids) AS point_id
        FROM (SELECT if(count(*) <= 16, list(point_id ORDER BY point_id), (SELECT max(ids) FROM taken)) AS ids
              FROM candidates)),
    score AS (
        SELECT avg(sqrt(squared)) AS avg_distance
        FROM pairs SEMI JOIN picks USING (point_id) SEMI JOIN picks other ON neighbor_id = other.point_id
        WHERE point_id < neighbor_id)
"""

GREEDY_DIVERSE_FEATURES = f"""
    WITH RECURSIVE candidates AS MATERIALIZED {_FEATURES}, pairs AS {pairs_of("candidates", 32)}, {_GREEDY_PICKS_CTE}
    SELECT pick_no, point_id, avg_distance FROM picks, score
"""

DELEGATES_AND_PICKS = f"""
    WITH RECURSIVE in_bucket AS MATERIALIZED (
            SELECT * RENAME part AS bucket FROM {pairs_of(_FEATURES, 32, "point_id & 31")}),
        traversal(bucket, centers) AS (
            SELECT bucket, [min(point_id)] FROM in_bucket GROUP BY bucket UNION ALL
            SELECT bucket, list_append(centers, first(point_id ORDER BY gap DESC, point_id))
            FROM (SELECT bucket, centers, point_id, min(squared) AS gap FROM traversal JOIN in_bucket USING (bucket)
                  WHERE len(centers) < 16 AND list_contains(centers, neighbor_id) GROUP BY ALL)
            WHERE gap > 0 GROUP BY bucket, centers),
        members AS (
            SELECT point_id, neighbor_id AS center_id, squared
            FROM in_bucket JOIN (SELECT bucket, max(centers) AS centers FROM traversal GROUP BY bucket) USING (bucket)
            WHERE list_contains(centers, neighbor_id)
            QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY squared, list_position(centers, center_id)) = 1),
        candidates AS MATERIALIZED (
            SELECT point_id, center_id, vec FROM members JOIN {_FEATURES} USING (point_id)
            QUALIFY row_number() OVER (PARTITION BY center_id ORDER BY squared, point_id) <= 16),
        pairs AS {pairs_of("candidates", 32)}, {_GREEDY_PICKS_CTE}
    SELECT point_id, center_id, pick_no, avg_distance FROM candidates LEFT JOIN picks USING (point_id), score
"""
