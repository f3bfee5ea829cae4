-- Every usable rating row with its prediction and error.
WITH u AS (SELECT user_id, CAST(features AS DOUBLE[]) AS uv FROM user_factors),
i AS (SELECT item_id, CAST(features AS DOUBLE[]) AS iv FROM item_factors),
r AS (SELECT user_id, movie_id AS item_id, rating FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT r.user_id, r.item_id, r.rating, list_dot_product(u.uv, i.iv) AS prediction,
       r.rating - list_dot_product(u.uv, i.iv) AS err
FROM r JOIN u USING (user_id) JOIN i USING (item_id)
