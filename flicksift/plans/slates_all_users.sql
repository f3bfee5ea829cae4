-- Enriched first-20 offline and nearline slates for every user with a stored list.
WITH lists AS (
    SELECT key, value,
           CASE WHEN regexp_full_match(key, '[0-9]+_offline') THEN 'offline' ELSE 'nearline' END AS tier,
           CAST(regexp_extract(key, '^([0-9]+)', 1) AS BIGINT) AS user_id,
           CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '|') END AS pieces
    FROM list_store
    WHERE regexp_full_match(key, '[0-9]+') OR regexp_full_match(key, '[0-9]+_offline')
),
details AS (
    SELECT m.movie_id AS item_id, substring(m.title, 1, 50) AS title, 'tt' || l.imdb_id AS imdb_key
    FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
),
slate AS (
    SELECT user_id, tier, CAST(len(pieces) AS INTEGER) AS list_length,
           unnest(pieces[1:20]) AS x, generate_subscripts(pieces[1:20], 1) AS position
    FROM lists
),
items AS (
    SELECT user_id, tier, CAST(position AS INTEGER) AS position,
           CASE WHEN tier = 'offline' THEN x ELSE split_part(x, ',', 1) END AS item_text, list_length
    FROM slate
)
SELECT i.user_id, i.tier, i.position, d.item_id, d.title, d.imdb_key, i.list_length
FROM items i JOIN details d ON regexp_full_match(i.item_text, '[0-9]+') AND d.item_id = TRY_CAST(i.item_text AS BIGINT)
