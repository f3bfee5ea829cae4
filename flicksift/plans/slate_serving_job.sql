-- Logged slate requests answered with enriched first-20 entries.
WITH req AS (
    SELECT request_id, substring(route, 6) AS tier, user_param
    FROM api_requests WHERE route IN ('/api/offline', '/api/nearline', '/api/online')
),
look AS (
    SELECT r.request_id, r.tier,
           CASE WHEN r.tier = 'offline' THEN r.user_param || '_offline' ELSE r.user_param END AS key
    FROM req r
),
lookup AS (
    SELECT l.request_id, l.tier, l.key, coalesce(s.value, '') AS value
    FROM look l LEFT JOIN list_store s ON s.key = l.key
),
entries AS (
    SELECT request_id, tier, CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '|') END AS e
    FROM lookup
),
slate AS (
    SELECT request_id, tier, CAST(len(e) AS INTEGER) AS list_length,
           unnest(e[1:20]) AS x, generate_subscripts(e[1:20], 1) AS position
    FROM entries
),
items AS (
    SELECT request_id, tier, CAST(position AS INTEGER) AS position,
           CASE WHEN tier = 'offline' THEN x ELSE split_part(x, ',', 1) END AS item_text, list_length
    FROM slate
),
details AS (
    SELECT m.movie_id AS item_id, substring(m.title, 1, 50) AS title, 'tt' || l.imdb_id AS imdb_key
    FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
)
SELECT i.request_id, i.tier, i.position, d.item_id, d.title, d.imdb_key, i.list_length
FROM items i JOIN details d ON regexp_full_match(i.item_text, '[0-9]+') AND d.item_id = TRY_CAST(i.item_text AS BIGINT)
