"""Shared CTEs and expressions for the DuckDB reference queries."""

CURRENT_RATINGS_CTE = """
current AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, line_no DESC) = 1
)"""

# Cosine similarity of `a.rating` and `b.rating` within each group.
COSINE_EXPR = """
CASE WHEN sum(a.rating::DOUBLE * a.rating) * sum(b.rating::DOUBLE * b.rating) > 0
     THEN sum(a.rating::DOUBLE * b.rating)
          / (sqrt(sum(a.rating::DOUBLE * a.rating)) * sqrt(sum(b.rating::DOUBLE * b.rating)))
     ELSE 0 END"""

# Requires a `matrix` table with one rating per user and movie.
MATRIX_NEIGHBOURS_CTE = f"""
neighbours AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(score, 9) DESC, strength DESC, similar_id
    )::INT AS place
    FROM (
        SELECT a.movie_id, b.movie_id AS similar_id, {COSINE_EXPR} AS score, count(*) AS strength
        FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY ALL)
    WHERE score > 0.97 AND strength > 50
)"""

NEIGHBOURS_CTE = (
    f"{CURRENT_RATINGS_CTE}, matrix AS (FROM current), {MATRIX_NEIGHBOURS_CTE}"
)

FOLD_EXPR = (
    "((row_number() OVER (ORDER BY line_no) - 1) * 5 // count(*) OVER () + 1)::INT"
)

FEED_CTE = r"""
verdicts AS (
    SELECT line_no, f, CASE
        WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
        WHEN len(f) < 3 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        ELSE 'ok' END AS status
    FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, '::')] AS f FROM rating_lines)
),
feed AS (
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}') THEN TRY_CAST(f[4] AS BIGINT) END
               AS rated_at
    FROM verdicts WHERE status = 'ok'
)"""

FEED_TITLES_CTE = r"""
titles AS (
    SELECT TRY_CAST(trim(f[1], ' ') AS BIGINT) AS movie_id, arg_max(f[2], line_no) AS title,
           count(*) AS versions
    FROM (SELECT line_no, string_split(regexp_replace(line, '[^\x00-\x7F]', '', 'g'), '::') AS f
          FROM title_lines)
    WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
    GROUP BY 1
)"""

WORDS_CTE = r"""
words AS (
    SELECT book_id, unnest(regexp_extract_all(lower(line), '[\p{L}\p{N}_]+')) AS word
    FROM book_lines
)"""

FAHRENHEIT_EXPR = "(tenths * 0.1::DOUBLE * 1.8::DOUBLE + 32)"

READINGS_CTE = f"""
readings AS (
    SELECT station_id, obs_date, entry_type, tenths, {FAHRENHEIT_EXPR} AS f
    FROM weather
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station_id, obs_date, entry_type)
        AND tenths IS NOT NULL AND quality_flag IS NULL
)"""

GRAPH_CTE = r"""
lines AS (
    SELECT ids[1] AS hero_id, ids[2:] AS neighbours
    FROM (SELECT TRY_CAST(regexp_extract_all(line, '[0-9]+') AS BIGINT[]) AS ids FROM hero_graph
          WHERE regexp_full_match(line, '[ \t]*[0-9]{1,18}([ \t]+[0-9]{1,18})*[ \t]*'))
),
entries AS (SELECT hero_id AS src, unnest(neighbours) AS dst FROM lines),
edges AS MATERIALIZED (SELECT src, dst, count(*) AS n FROM entries GROUP BY ALL),
links AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
),
heroes AS (SELECT hero_id FROM lines UNION SELECT dst FROM entries),
degrees AS (SELECT hero_id, sum(len(neighbours))::BIGINT AS connections FROM lines GROUP BY 1),
names AS (SELECT hero_id, min(hero_name) AS hero_name FROM hero_names GROUP BY 1)"""

# Requires WITH RECURSIVE. `distances` contains every hero reachable from hero 5306.
DISTANCES_CTE = f"""{GRAPH_CTE},
distances(hero_id, distance) USING KEY (hero_id) AS (
    SELECT 5306::BIGINT, 0
    UNION ALL
    SELECT DISTINCT dst, distance + 1 FROM distances JOIN edges ON hero_id = src
    WHERE dst NOT IN (SELECT hero_id FROM recurring.distances)
)"""
