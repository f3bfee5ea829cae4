-- Decodable entries of the stored nearline and offline lists, numbered in stored order.
WITH lists AS (
    SELECT key, value,
           CASE WHEN regexp_full_match(key, '[0-9]+_offline') THEN 'offline' ELSE 'nearline' END AS tier,
           CAST(regexp_extract(key, '^([0-9]+)', 1) AS BIGINT) AS user_id,
           CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '|') END AS pieces
    FROM list_store
    WHERE regexp_full_match(key, '[0-9]+') OR regexp_full_match(key, '[0-9]+_offline')
),
kept AS (
    SELECT user_id, tier, list_filter(pieces, lambda x: (CASE WHEN tier = 'offline' THEN regexp_full_match(x, '[0-9]+')
                ELSE regexp_full_match(x, '[0-9]+,[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(split_part(x, ',', 2) AS DOUBLE)) END)) AS entries FROM lists
),
flat AS (
    SELECT user_id, tier, unnest(entries) AS e, generate_subscripts(entries, 1) AS rank FROM kept
)
SELECT user_id, tier, CAST(rank AS INTEGER) AS rank,
       CAST(split_part(e, ',', 1) AS BIGINT) AS item_id,
       CASE WHEN tier = 'nearline' THEN CAST(split_part(e, ',', 2) AS DOUBLE) END AS score
FROM flat
