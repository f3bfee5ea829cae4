-- Stored list pieces that do not decode, with their 1-based position.
WITH lists AS (
    SELECT key, value,
           CASE WHEN regexp_full_match(key, '[0-9]+_offline') THEN 'offline' ELSE 'nearline' END AS tier,
           CAST(regexp_extract(key, '^([0-9]+)', 1) AS BIGINT) AS user_id,
           CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '|') END AS pieces
    FROM list_store
    WHERE regexp_full_match(key, '[0-9]+') OR regexp_full_match(key, '[0-9]+_offline')
),
flat AS (
    SELECT key, tier, unnest(pieces) AS x, generate_subscripts(pieces, 1) AS position FROM lists
)
SELECT key, CAST(position AS INTEGER) AS position, x AS entry
FROM flat
WHERE NOT coalesce((CASE WHEN tier = 'offline' THEN regexp_full_match(x, '[0-9]+')
                ELSE regexp_full_match(x, '[0-9]+,[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(split_part(x, ',', 2) AS DOUBLE)) END), false)
