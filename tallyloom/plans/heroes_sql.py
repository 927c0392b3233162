"""DuckDB reference queries for the jobs in `heroes`."""

from tallyloom.plans.common_sql import GRAPH_CTE

HERO_DEGREE_LITERAL = """
SELECT split_part(line, ' ', 1) AS head,
       sum(length(line) - length(replace(line, ' ', '')))::BIGINT AS connections
FROM hero_graph
WHERE line IS NOT NULL
GROUP BY 1
"""

HERO_DEGREE_DISTRIBUTION = f"""
WITH {GRAPH_CTE}
SELECT DISTINCT connections, count(*) OVER (PARTITION BY connections) AS heroes,
       cume_dist() OVER (ORDER BY connections DESC) AS share_at_least
FROM degrees
"""

HERO_GRAPH_AUDIT = f"""
WITH {GRAPH_CTE}
SELECT hero_id, 'no_line' AS issue FROM heroes ANTI JOIN lines USING (hero_id)
UNION SELECT src, 'self_reference' FROM edges WHERE src = dst
UNION SELECT src, 'repeated_edge' FROM edges WHERE n > 1
UNION SELECT e.src, 'one_way' FROM edges e ANTI JOIN edges r ON e.src = r.dst AND e.dst = r.src
UNION SELECT hero_id, 'unnamed' FROM heroes LEFT JOIN names USING (hero_id) WHERE hero_name IS NULL
UNION SELECT hero_id, 'several_names' FROM heroes JOIN hero_names USING (hero_id)
      GROUP BY 1 HAVING count(DISTINCT hero_name) > 1
UNION SELECT hero_id, 'unused_name' FROM names ANTI JOIN heroes USING (hero_id)
      WHERE hero_id IS NOT NULL
"""
