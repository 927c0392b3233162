"""DuckDB reference queries for the jobs in `network` that produce exact results."""

from tallyloom.plans.common_sql import GRAPH_CTE

_HUB_DISTANCES_CTE = f"""{GRAPH_CTE},
walks(hub_id, hero_id, length) AS (
    (SELECT hero_id, hero_id, 0 FROM degrees ORDER BY connections DESC, hero_id LIMIT 10)
    UNION
    SELECT hub_id, dst, length + 1 FROM walks JOIN edges ON hero_id = src WHERE length < 10
),
from_hubs AS (SELECT hub_id, hero_id, min(length) AS distance FROM walks GROUP BY 1, 2)"""

HERO_TRIANGLES = f"""
WITH {GRAPH_CTE},
closed AS (
    SELECT a.src AS hero_id, count(*) AS n
    FROM links a JOIN links b ON a.dst = b.src JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE b.src < b.dst
    GROUP BY 1
)
SELECT hero_id, (SELECT count(*) FROM links WHERE src = hero_id) AS partners,
       coalesce(n, 0) AS triangles,
       coalesce(n / (SELECT count(*) * (count(*) - 1) / 2 FROM links WHERE src = hero_id), 0)
           AS clustering
FROM heroes LEFT JOIN closed USING (hero_id)
"""

HERO_SUGGESTIONS = f"""
WITH {GRAPH_CTE},
partners AS (SELECT dst FROM links WHERE src = 5306),
candidates AS (
    SELECT dst AS hero_id, count(*) AS shared FROM links
    WHERE src IN (FROM partners) AND dst NOT IN (FROM partners) AND dst <> 5306
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY shared DESC, hero_id)::INT AS place, hero_id, hero_name, shared
FROM candidates LEFT JOIN names USING (hero_id)
QUALIFY place <= 10
"""

HUB_CLOSENESS = f"""
WITH RECURSIVE {_HUB_DISTANCES_CTE}
SELECT hub_id AS hero_id, count(nullif(distance, 0)) AS reached,
       avg(nullif(distance, 0)) AS mean_distance, max(nullif(distance, 0)) AS farthest
FROM from_hubs
GROUP BY hub_id
"""

NEAREST_HUB = f"""
WITH RECURSIVE {_HUB_DISTANCES_CTE}
SELECT hero_id, hub_id, distance
FROM heroes LEFT JOIN from_hubs USING (hero_id)
QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY distance, hub_id) = 1
"""

HERO_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTE},
labels(hero_id, component_id) USING KEY (hero_id) AS (
    SELECT hero_id, hero_id FROM heroes
    UNION ALL
    SELECT dst, min(sender.component_id)
    FROM labels sender
    JOIN links ON sender.hero_id = src
    JOIN recurring.labels own ON own.hero_id = dst
    WHERE sender.component_id < own.component_id
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

HERO_PAGERANK = f"""
WITH RECURSIVE {GRAPH_CTE},
fan_out AS MATERIALIZED (
    SELECT hero_id, count(dst) AS n, count(*) OVER () AS everyone
    FROM heroes LEFT JOIN edges ON hero_id = src GROUP BY 1
),
ranks(iteration, hero_id, n, everyone, influence) AS (
    SELECT 0, hero_id, n, everyone, 1 / everyone FROM fan_out
    UNION ALL
    SELECT iteration + 1, hero_id, n, everyone,
           0.15::DOUBLE / everyone + 0.85::DOUBLE * (
               coalesce(received, 0) + sum(if(n = 0, influence, 0)) OVER () / everyone)
    FROM ranks LEFT JOIN (
        SELECT dst AS hero_id, sum(influence / ranks.n) AS received
        FROM ranks JOIN edges ON ranks.hero_id = src GROUP BY 1) USING (hero_id)
    WHERE iteration < 20
)
SELECT hero_id, influence FROM ranks WHERE iteration = 20
"""
