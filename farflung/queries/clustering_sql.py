"""DuckDB reference queries for the reports on fixed centers and density-based clusters."""

from farflung.queries.distances_sql import (
    pairs_of,
    valid_points_sql,
    squared_distance_sql,
)

_SITES = f"({valid_points_sql('sites', 2)})"
_FEATURES = f"({valid_points_sql('feature_points', 32)})"

_ASSIGNED = f"""(
    SELECT point_id, p.vec, site_id, {squared_distance_sql("p", "s", 2)} AS squared
    FROM ({valid_points_sql("map_points", 2)}) p, {_SITES} s
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY squared, site_id) = 1
)"""

NEAREST_SITE = f"SELECT point_id, site_id, sqrt(squared) AS dist FROM {_ASSIGNED}"

WORST_SERVED_POINTS = f"""
    SELECT (row_number() OVER (ORDER BY squared DESC, point_id))::INT AS far_rank,
           point_id, site_id, sqrt(squared) AS dist
    FROM {_ASSIGNED} QUALIFY far_rank <= 100
"""

SITE_CLUSTER_SUMMARY = f"""
    WITH assigned AS MATERIALIZED {_ASSIGNED},
         widths AS (SELECT site_id, sqrt(max({squared_distance_sql("a", "b", 2)})) AS width
                    FROM assigned a JOIN assigned b USING (site_id) GROUP BY site_id)
    SELECT site_id, count(point_id) AS n_points, avg(sqrt(squared)) AS avg_dist, sqrt(max(squared)) AS radius,
           coalesce(max(width), 0) AS diameter
    FROM {_SITES} LEFT JOIN assigned USING (site_id) LEFT JOIN widths USING (site_id) GROUP BY site_id
"""

NEAREST_CLASS_MEAN = f"""
    WITH means AS (SELECT label, [{", ".join(f"avg(vec[{axis + 1}])" for axis in range(32))}] AS vec
                   FROM {_FEATURES} WHERE label IS NOT NULL GROUP BY label)
    SELECT point_id, p.label, m.label AS predicted_label, sqrt({squared_distance_sql("p", "m", 32)}) AS dist
    FROM {_FEATURES} p, means m QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, m.label) = 1
"""

ISOLATED_POINTS = f"""
    WITH counted AS MATERIALIZED (
             SELECT a.point_id, any_value(a.vec) AS vec, count(*) - 1 AS n
             FROM ({valid_points_sql("map_points", 2)}) a, ({valid_points_sql("map_points", 2)}) b
             WHERE b.vec[1] BETWEEN a.vec[1] - 3 AND a.vec[1] + 3 AND {squared_distance_sql("a", "b", 2)} <= 4
             GROUP BY a.point_id),
         kept AS MATERIALIZED (SELECT DISTINCT vec[1] AS x, vec[2] AS y FROM counted WHERE n >= 10)
    SELECT point_id, n < 10 AS isolated, if(n < 10, n::INT, NULL) AS n_neighbors,
           (SELECT coalesce(sqrt(max((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))), 0)
            FROM kept a, kept b) AS kept_diameter
    FROM counted
"""

_FEATURE_PAIRS = pairs_of(_FEATURES, 32)

NEAREST_LABELS = f"""
    SELECT p.point_id, neighbor_id, n.label, sqrt(squared) AS dist
    FROM {_FEATURE_PAIRS} JOIN {_FEATURES} p USING (point_id) JOIN {_FEATURES} n ON neighbor_id = n.point_id
    WHERE p.label IS NULL AND n.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY squared, neighbor_id) = 1
"""

NEIGHBOR_VOTES = f"""
    WITH voters AS (
        SELECT pairs.point_id, n.label AS vote,
               row_number() OVER (PARTITION BY pairs.point_id ORDER BY squared, neighbor_id) AS place
        FROM {_FEATURE_PAIRS} pairs JOIN {_FEATURES} n ON neighbor_id = n.point_id
        WHERE n.label IS NOT NULL AND pairs.point_id <> neighbor_id QUALIFY place <= 10
    ), tallies AS (SELECT point_id, vote, count(*) AS n, min(place) AS nearest FROM voters GROUP BY ALL)
    SELECT *, label IS NOT NULL AND own_votes = 0 AND 2 * n_votes > n_voters AS suspect
    FROM (
        SELECT point_id, label, first(vote ORDER BY n DESC, nearest) AS voted_label, coalesce(max(n), 0) AS n_votes,
               coalesce(max(n) FILTER (vote = label), 0) AS own_votes, coalesce(sum(n), 0)::BIGINT AS n_voters
        FROM {_FEATURES} LEFT JOIN tallies USING (point_id) GROUP BY point_id, label
    )
"""

ISOLATED_FEATURES = f"""
    WITH pairs AS MATERIALIZED {_FEATURE_PAIRS},
         counted AS MATERIALIZED (SELECT point_id, count(*) - 1 AS n FROM pairs WHERE squared <= 36 GROUP BY point_id)
    SELECT point_id, n < 10 AS isolated, if(n < 10, n::INT, NULL) AS n_neighbors,
           (SELECT coalesce(sqrt(max(squared)), 0)
            FROM pairs JOIN counted a USING (point_id) JOIN counted b ON neighbor_id = b.point_id
            WHERE a.n >= 10 AND b.n >= 10) AS kept_diameter
    FROM counted
"""


def _dbscan_sql(points: str, dim: int, radius: int) -> str:
    """Build a DBSCAN query (minimum 10 neighbours) that labels each cluster by propagating its lowest core point id."""
    members = f"members JOIN {points} USING (point_id)"
    return f"""
        WITH RECURSIVE near AS MATERIALIZED (FROM {pairs_of(points, dim)} WHERE squared <= {radius * radius}),
            core AS MATERIALIZED (SELECT point_id FROM near GROUP BY point_id HAVING count(*) > 10),
            links AS MATERIALIZED (SELECT point_id, neighbor_id FROM near SEMI JOIN core USING (point_id)),
            flooded(point_id, cluster_id) USING KEY (point_id) AS (
                SELECT point_id, point_id FROM core UNION ALL
                SELECT links.point_id, min(news.cluster_id)
                FROM links JOIN flooded news ON neighbor_id = news.point_id
                     JOIN recurring.flooded known ON links.point_id = known.point_id
                GROUP BY links.point_id HAVING min(news.cluster_id) < min(known.cluster_id)),
            members AS MATERIALIZED (
                SELECT near.point_id, arg_min(cluster_id, (squared, neighbor_id)) AS cluster_id
                FROM near LEFT JOIN flooded ON neighbor_id = flooded.point_id GROUP BY near.point_id),
            clusters AS (
                SELECT part AS cluster_id, count(*) FILTER (point_id = neighbor_id) AS cluster_size,
                       sqrt(max(squared)) AS cluster_diameter
                FROM {pairs_of(members, dim, "cluster_id")} GROUP BY part)
        SELECT point_id, point_id IN (FROM core) AS is_core, cluster_id, cluster_size, cluster_diameter
        FROM members LEFT JOIN clusters USING (cluster_id)
    """


DENSE_MAP_REGIONS = _dbscan_sql(f"({valid_points_sql('map_points', 2)})", 2, radius=1)

DENSE_FEATURE_REGIONS = _dbscan_sql(_FEATURES, 32, radius=4)
