-- Dot-product prediction for every distinct rated (user, movie) with both vectors.
WITH u AS (SELECT user_id, CAST(features AS DOUBLE[]) AS uv FROM user_factors),
i AS (SELECT item_id, CAST(features AS DOUBLE[]) AS iv FROM item_factors),
r AS (SELECT user_id, movie_id AS item_id, rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
pairs AS (SELECT DISTINCT user_id, item_id FROM r)
SELECT p.user_id, p.item_id, list_dot_product(u.uv, i.iv) AS prediction
FROM pairs p JOIN u USING (user_id) JOIN i USING (item_id)
