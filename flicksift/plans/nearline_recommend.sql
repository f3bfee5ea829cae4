-- Each user's ranked next-item list from their latest valid rating line,
-- written directly in SQL as an independent statement of the job.
WITH vec AS (
    SELECT item_id, CAST(features AS DOUBLE[]) AS v,
           sqrt(list_sum(list_transform(CAST(features AS DOUBLE[]), lambda x: x * x))) AS norm
    FROM item_factors
),
nz AS (SELECT * FROM vec WHERE norm > 0),
edges AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS sim
    FROM nz a JOIN nz b ON a.item_id <> b.item_id
    WHERE list_dot_product(a.v, b.v) / (a.norm * b.norm) >= 0.6
),
idx AS (
    SELECT * FROM edges
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) <= 100
),
toks AS (
    SELECT seq, arrived_at, string_split(regexp_replace(line, '[ \t\r]+$', ''), ' ') AS t
    FROM rating_events
),
valid AS (
    SELECT seq, arrived_at,
           TRY_CAST(t[1] AS BIGINT) AS user_id,
           TRY_CAST(t[2] AS BIGINT) AS item_id,
           TRY_CAST(t[3] AS DOUBLE) AS rating
    FROM toks
    WHERE len(t) = 3
      AND regexp_full_match(t[1], '[+-]?[0-9]+')
      AND regexp_full_match(t[2], '[+-]?[0-9]+')
      AND regexp_full_match(t[3], '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
),
ok AS (
    SELECT * FROM valid
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS n FROM ok
),
latest AS (
    SELECT * FROM ordered QUALIFY n = max(n) OVER (PARTITION BY user_id)
),
hist AS (
    SELECT l.seq, e.item_id, e.rating
    FROM latest l JOIN ordered e ON e.user_id = l.user_id AND e.n BETWEEN l.n - 100 AND l.n
),
cands AS (
    SELECT l.seq, l.user_id, i.neighbor_id AS cand
    FROM latest l JOIN idx i ON i.item_id = l.item_id
    WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.seq = l.seq AND h.item_id = i.neighbor_id)
),
ev AS (
    SELECT c.seq, c.user_id, c.cand, i.sim * h.rating AS evidence, h.rating
    FROM cands c
    JOIN hist h ON h.seq = c.seq
    JOIN idx i ON i.item_id = h.item_id AND i.neighbor_id = c.cand AND i.sim > 0.7
),
sc AS (
    SELECT seq, user_id, cand,
           round(sum(evidence) / count(*)
                 + log2(greatest(count(*) FILTER (WHERE rating >= 3.0), 1))
                 - log2(greatest(count(*) FILTER (WHERE rating < 3.0), 1)), 6) AS score
    FROM ev GROUP BY seq, user_id, cand
)
SELECT user_id, seq,
       CAST(row_number() OVER (PARTITION BY seq ORDER BY score DESC, cand) AS INTEGER) AS rank,
       cand AS item_id, score
FROM sc
