"""DuckDB SQL for the distance reports. These queries compare all pairs, so they only suit small tables."""


def valid_points_sql(table: str, dim: int | None = None) -> str:
    """Build a query for the rows of a table with a valid ``vec``, adding its length as ``dim``."""
    return f"""
        SELECT *, len(vec)::INT AS dim FROM {table}
        WHERE len(vec) {"> 0" if dim is None else f"= {dim}"}
          AND len(list_filter(vec, lambda x: isfinite(x))) = len(vec)
    """


def squared_distance_sql(a: str, b: str, dim: int | None = None) -> str:
    """Build an expression for the squared distance between the ``vec`` of two rows, summed in coordinate order."""
    term = "({a}.vec[{i}] - {b}.vec[{i}]) * ({a}.vec[{i}] - {b}.vec[{i}])"
    if dim is None:
        return f"list_reduce([{term.format(a=a, b=b, i='i')} FOR i IN range(1, {a}.dim + 1)], lambda s, x: s + x)"
    return "(" + " + ".join(term.format(a=a, b=b, i=i + 1) for i in range(dim)) + ")"


def pairs_of(points: str, dim: int, partition_expr: str = "0") -> str:
    """Build a query for ``part, point_id, neighbor_id, squared``: all ordered pairs per partition, with self-pairs."""
    axes = range(1, dim + 1)
    coords_sql = f"(SELECT {partition_expr} AS part, point_id, {', '.join(f'vec[{i}] AS x{i}' for i in axes)} FROM {points})"
    squared_expr = " + ".join(f"(a.x{i} - b.x{i}) * (a.x{i} - b.x{i})" for i in axes)
    return f"""(
        SELECT a.part, a.point_id, b.point_id AS neighbor_id, {squared_expr} AS squared
        FROM {coords_sql} a JOIN {coords_sql} b ON {"true" if partition_expr == "0" else "a.part = b.part"}
    )"""


_MAP_POINTS = f"({valid_points_sql('map_points', 2)})"
_SET_POINTS = f"({valid_points_sql('set_points')})"
_FEATURES = f"({valid_points_sql('feature_points', 32)})"
_EMBEDDINGS = f"({valid_points_sql('(SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings)', 64)})"

DISTANCES_WITHIN_SETS = f"""
    SELECT a.set_id, a.point_id AS id_a, b.point_id AS id_b, sqrt({squared_distance_sql("a", "b")}) AS dist
    FROM {_SET_POINTS} a JOIN {_SET_POINTS} b ON a.set_id = b.set_id AND a.dim = b.dim AND a.point_id < b.point_id
"""

DISTANCES_TO_HUBS = f"""
    SELECT point_id, hub_id, sqrt({squared_distance_sql("p", "h", 2)}) AS dist FROM {_MAP_POINTS} p, ({valid_points_sql("hubs", 2)}) h
"""

EMBEDDING_SPREAD = f"""
    SELECT (SELECT count(*) FROM {_EMBEDDINGS}) AS n_points,
           avg(dist) AS avg_distance, coalesce(max(dist), 0) AS diameter
    FROM (SELECT sqrt({squared_distance_sql("a", "b", 64)}) AS dist
          FROM {_EMBEDDINGS} a JOIN {_EMBEDDINGS} b ON a.vec_id < b.vec_id)
"""

SET_SPREAD = f"""
    SELECT p.set_id, dim, count(DISTINCT point_id) AS n_points, count(DISTINCT [x + 0.0 FOR x IN vec]) AS n_positions,
           coalesce(max(dist), 0) AS diameter, avg(dist) AS avg_distance
    FROM {_SET_POINTS} p LEFT JOIN ({DISTANCES_WITHIN_SETS}) ON id_a = point_id GROUP BY ALL
"""

FARTHEST_PAIR = f"""
    SELECT id_a, id_b, sqrt(squared) AS dist
    FROM (SELECT a.point_id AS id_a, b.point_id AS id_b, {squared_distance_sql("a", "b", 32)} AS squared
          FROM {_FEATURES} a JOIN {_FEATURES} b ON a.point_id < b.point_id)
    ORDER BY squared DESC, id_a, id_b LIMIT 1
"""

DIAMETER_PER_SOURCE = f"""
    WITH widest AS (SELECT a.source_id, a.point_id AS id_a, b.point_id AS id_b, {squared_distance_sql("a", "b", 2)} AS squared
                    FROM {_MAP_POINTS} a
                    JOIN {_MAP_POINTS} b ON a.source_id IS NOT DISTINCT FROM b.source_id AND a.point_id < b.point_id
                    QUALIFY row_number() OVER (PARTITION BY a.source_id ORDER BY squared DESC, id_a, id_b) = 1)
    SELECT s.source_id, n_points, coalesce(sqrt(squared), 0) AS diameter, id_a, id_b
    FROM (SELECT source_id, count(*) AS n_points FROM {_MAP_POINTS} GROUP BY ALL) s
    LEFT JOIN widest w ON s.source_id IS NOT DISTINCT FROM w.source_id
"""

_MAP_PAIRS = f"""
    SELECT a.point_id, b.point_id AS other_id, {squared_distance_sql("a", "b", 2)} AS squared
    FROM {_MAP_POINTS} a JOIN {_MAP_POINTS} b ON a.point_id <> b.point_id
"""

NEAREST_OTHER_POINT = f"""
    SELECT point_id, min(other_id) AS nearest_id, sqrt(squared) AS dist
    FROM ({_MAP_PAIRS}) JOIN (SELECT point_id, min(squared) AS squared FROM ({_MAP_PAIRS}) GROUP BY ALL)
    USING (point_id, squared) GROUP BY ALL
"""

FARTHEST_OTHER_POINT = f"""
    SELECT point_id, min(other_id) AS partner_id, sqrt(squared) AS dist
    FROM ({_MAP_PAIRS}) JOIN (SELECT point_id, max(squared) AS squared FROM ({_MAP_PAIRS}) GROUP BY ALL)
    USING (point_id, squared) GROUP BY ALL
"""

_FEATURE_PAIRS = pairs_of(_FEATURES, 32)

_TEN_NEAREST_TEMPLATE = """
    SELECT point_id, (row_number() OVER (PARTITION BY point_id ORDER BY squared, neighbor_id))::INT AS neighbor_rank,
           neighbor_id, sqrt(squared) AS dist
    FROM {pairs} WHERE point_id <> neighbor_id QUALIFY neighbor_rank <= 10
"""

TEN_NEAREST_FEATURES = _TEN_NEAREST_TEMPLATE.format(pairs=_FEATURE_PAIRS)

FIVE_FARTHEST_FEATURES = f"""
    SELECT point_id,
           (row_number() OVER (PARTITION BY point_id ORDER BY squared DESC, neighbor_id))::INT AS partner_rank,
           neighbor_id AS partner_id, sqrt(squared) AS dist
    FROM {_FEATURE_PAIRS} WHERE point_id <> neighbor_id QUALIFY partner_rank <= 5
"""

_FEED_POINTS = (
    f"(SELECT DISTINCT point_id, vec FROM ({valid_points_sql('point_feed', 2)}))"
)

TEN_NEAREST_IN_FEED = _TEN_NEAREST_TEMPLATE.format(
    pairs=f"(FROM {pairs_of(_FEED_POINTS, 2)} WHERE point_id % 100 = 0)"
)

NEIGHBOR_COUNTS = f"""
    SELECT point_id, count(*) - 1 AS n_neighbors FROM {_FEATURE_PAIRS} WHERE squared <= 6.25 GROUP BY point_id
"""

_DISTINCT_POSITIONS = f"(SELECT min(point_id) AS point_id, vec, count(*) AS copies FROM {_FEATURES} GROUP BY vec)"

CLOSE_FEATURE_PAIRS = f"""
    SELECT point_id AS id_a, neighbor_id AS id_b, sqrt(squared) AS dist, false AS is_copy
    FROM {pairs_of(_DISTINCT_POSITIONS, 32)} WHERE point_id < neighbor_id AND squared <= 4
    UNION ALL
    SELECT a.point_id, b.point_id, 0, true
    FROM {_DISTINCT_POSITIONS} a JOIN {_FEATURES} b ON a.vec = b.vec AND a.point_id < b.point_id
"""

FEATURES_IN_RANGE = f"""
    SELECT point_id, neighbor_id, sqrt(squared) AS dist, copies
    FROM (SELECT a.point_id, b.point_id AS neighbor_id, {squared_distance_sql("a", "b", 32)} AS squared, copies
          FROM {_FEATURES} a, {_DISTINCT_POSITIONS} b WHERE a.point_id % 100 = 0)
    WHERE squared <= 9
"""

FARTHEST_EMBEDDINGS = f"""
    SELECT id_a, id_b, sqrt(squared) AS dist
    FROM (SELECT a.vec_id AS id_a, b.vec_id AS id_b, {squared_distance_sql("a", "b", 64)} AS squared
          FROM {_EMBEDDINGS} a JOIN {_EMBEDDINGS} b ON a.vec_id < b.vec_id)
    ORDER BY squared DESC, id_a, id_b LIMIT 1
"""
