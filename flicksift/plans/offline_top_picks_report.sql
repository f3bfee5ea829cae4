-- The ten users whose best pick scores highest.
WITH u AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors),
i AS (SELECT item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors),
scored AS (
    SELECT u.user_id, i.item_id, list_dot_product(u.v, i.v) AS score
    FROM u CROSS JOIN i
),
best AS (
    SELECT user_id, item_id, score FROM scored
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, user_id) AS INTEGER) AS rank, user_id, item_id, score
FROM best
QUALIFY rank <= 10
