"""DuckDB reference queries for the jobs in `paths`."""

from tallyloom.plans.common_sql import DISTANCES_CTE

_SHORTEST_EDGES_CTE = f"""{DISTANCES_CTE},
shortest AS MATERIALIZED (
    SELECT src, dst
    FROM edges JOIN distances a ON a.hero_id = src JOIN distances b ON b.hero_id = dst
    WHERE b.distance = a.distance + 1 AND b.distance <= 10
)"""

BFS_ROUND_STATE = f"""
WITH RECURSIVE {DISTANCES_CTE},
lists AS (SELECT hero_id, list_sort(flatten(list(neighbours))) AS neighbours FROM lines GROUP BY 1)
SELECT hero_id, coalesce(neighbours, []) AS neighbours, coalesce(d.distance, 9999) AS distance,
       CASE WHEN d.distance < 2 THEN 'BLACK' WHEN d.distance = 2 THEN 'GRAY' ELSE 'WHITE' END
           AS colour
FROM lists FULL JOIN (FROM distances WHERE distance <= 2) d USING (hero_id)
"""

BFS_RESUME = f"""
WITH RECURSIVE {DISTANCES_CTE}
SELECT hero_id, distance, if(distance <= 3, 1, 2) AS found_in_run FROM distances
"""

SHORTEST_HERO_PATH = f"""
WITH RECURSIVE {_SHORTEST_EDGES_CTE},
chain(hero_id, step) AS (
    SELECT hero_id, distance FROM distances WHERE hero_id = 14 AND distance <= 10
    UNION ALL
    SELECT min(src), step - 1 FROM chain JOIN shortest ON hero_id = dst GROUP BY step
)
SELECT step, hero_id, hero_name FROM chain LEFT JOIN names USING (hero_id)
"""

SHORTEST_PATH_COUNTS = f"""
WITH RECURSIVE {_SHORTEST_EDGES_CTE},
routes(hero_id, distance, paths, predecessors) AS (
    SELECT 5306::BIGINT, 0, 1::BIGINT, 0::BIGINT
    UNION ALL
    SELECT dst, distance + 1, sum(paths)::BIGINT, count(*)
    FROM routes JOIN shortest ON hero_id = src GROUP BY 1, 2
)
SELECT * FROM routes
"""
