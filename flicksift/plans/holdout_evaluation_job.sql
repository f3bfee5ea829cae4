-- Hold-out RMSE of the saved model and the number of cold rows.
WITH u AS (SELECT user_id, CAST(features AS DOUBLE[]) AS uv FROM user_factors),
i AS (SELECT item_id, CAST(features AS DOUBLE[]) AS iv FROM item_factors),
r AS (SELECT user_id, movie_id AS item_id, rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
h AS (SELECT user_id, movie_id AS item_id, rating FROM holdout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
s AS (
    SELECT h.rating, u.uv, i.iv, (u.uv IS NOT NULL AND i.iv IS NOT NULL) AS ok
    FROM h LEFT JOIN u USING (user_id) LEFT JOIN i USING (item_id)
)
SELECT count(*) FILTER (WHERE ok) AS n_scored, count(*) FILTER (WHERE NOT ok) AS n_cold,
       sqrt(avg(CASE WHEN ok THEN (rating - list_dot_product(uv, iv)) ^ 2 END)) AS rmse
FROM s
