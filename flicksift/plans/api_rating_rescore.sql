-- Each user's nearline list after the API's rating submissions are streamed.
WITH toks AS (
    SELECT seq, arrived_at, line, string_split(regexp_replace(line, '[ \t\r]+$', ''), ' ') AS t
    FROM (
        SELECT request_id AS seq, requested_at AS arrived_at,
               coalesce(user_param, 'undefined') || ' ' || coalesce(movie_param, 'undefined') || ' '
               || coalesce(rating_param, 'undefined') AS line
        FROM api_requests WHERE route = '/api/rate'
    )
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
vec AS (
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
    SELECT item_id, neighbor_id, sim,
           row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) AS rnk
    FROM edges
    QUALIFY rnk <= 100
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS n FROM valid
),
hist AS (
    SELECT e.seq, e.user_id, CAST(h.n - greatest(e.n - 100, 1) + 1 AS INTEGER) AS pos,
           h.item_id, h.rating
    FROM ordered e JOIN ordered h ON h.user_id = e.user_id AND h.n BETWEEN e.n - 100 AND e.n
),
cands AS (
    SELECT e.seq, e.user_id, e.item_id, i.neighbor_id AS candidate_id, i.sim
    FROM ordered e JOIN idx i ON i.item_id = e.item_id
),
unseen AS (
    SELECT c.seq, c.user_id, c.candidate_id FROM cands c
    WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.seq = c.seq AND h.item_id = c.candidate_id)
),
ev AS (
    SELECT u.seq, u.candidate_id, h.pos, i.sim, h.rating, i.sim * h.rating AS evidence
    FROM unseen u
    JOIN hist h ON h.seq = u.seq
    JOIN idx i ON i.item_id = h.item_id AND i.neighbor_id = u.candidate_id AND i.sim > 0.7
),
sc AS (
    SELECT seq, candidate_id,
           round(sum(evidence) / count(*)
                 + log2(greatest(count(*) FILTER (WHERE rating >= 3.0), 1))
                 - log2(greatest(count(*) FILTER (WHERE rating < 3.0), 1)), 6) AS score
    FROM ev GROUP BY seq, candidate_id
),
ranked AS (SELECT s.seq, o.user_id, o.n, s.candidate_id AS item_id, s.score FROM sc s JOIN ordered o USING (seq)),
lastev AS (SELECT user_id, max(n) AS n FROM ranked GROUP BY user_id),
streamed AS (SELECT r.user_id, r.item_id, r.score FROM ranked r JOIN lastev l USING (user_id, n)),
lists AS (
    SELECT key, value,
           CASE WHEN regexp_full_match(key, '[0-9]+_offline') THEN 'offline' ELSE 'nearline' END AS tier,
           CAST(regexp_extract(key, '^([0-9]+)', 1) AS BIGINT) AS user_id,
           CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '|') END AS pieces
    FROM list_store
    WHERE regexp_full_match(key, '[0-9]+') OR regexp_full_match(key, '[0-9]+_offline')
),
stored AS (
    SELECT user_id, CAST(split_part(e, ',', 1) AS BIGINT) AS item_id, CAST(split_part(e, ',', 2) AS DOUBLE) AS score
    FROM (
        SELECT user_id, unnest(list_filter(pieces, lambda x: regexp_full_match(x, '[0-9]+,[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                                   AND isfinite(TRY_CAST(split_part(x, ',', 2) AS DOUBLE)))) AS e
        FROM lists WHERE tier = 'nearline'
    )
),
final_rows AS (
    SELECT user_id, item_id, score FROM streamed
    UNION ALL
    SELECT user_id, item_id, score FROM stored WHERE user_id NOT IN (SELECT user_id FROM streamed)
),
final AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
           item_id, score
    FROM final_rows
)
SELECT * FROM final
