"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

DOCUMENT_QUALITY = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), spelled AS (
    SELECT serial, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT serial, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM spelled
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY serial, phrase) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed
            OR 4 * n_symbols > n_words
            OR 2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) > n_words
            OR 2 * len([two FOR two IN list_zip(words, words[2:]) IF two[1] = two[2]]) > n_words
            OR 2 * n_dup_lines > len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words) AS kept
FROM split LEFT JOIN covered USING (serial)
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS serial, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(rule) DESC) = 1
"""
