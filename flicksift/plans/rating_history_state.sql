-- Each user's last 100 valid events after the whole stream.
WITH toks AS (
    SELECT seq, arrived_at, line, string_split(regexp_replace(line, '[ \t\r]+$', ''), ' ') AS t
    FROM rating_events
),
parsed AS (
    SELECT seq, arrived_at, line, t,
           CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t[3] AS DOUBLE) END AS rating
    FROM toks
),
valid AS (
    SELECT seq, arrived_at, user_id, item_id, rating FROM parsed
    WHERE len(t) = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL
      AND rating IS NOT NULL AND isfinite(rating)
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, seq DESC) AS back,
           count(*) OVER (PARTITION BY user_id) AS total
    FROM valid
)
SELECT user_id, CAST(least(total, 100) - back + 1 AS INTEGER) AS pos, seq, item_id, rating
FROM ordered WHERE back <= 100
