-- Offline top-100 store rows for users 1 to 100.
WITH u AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors),
i AS (SELECT item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors),
scored AS (
    SELECT u.user_id, i.item_id, list_dot_product(u.v, i.v) AS score
    FROM u CROSS JOIN i
),
top AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk
    FROM scored WHERE user_id BETWEEN 1 AND 100 QUALIFY rnk <= 100
)
SELECT CAST(user_id AS VARCHAR) || '_offline' AS key,
       string_agg(CAST(item_id AS VARCHAR), '|' ORDER BY rnk) AS value
FROM top GROUP BY user_id
