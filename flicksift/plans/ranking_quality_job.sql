-- How well each user's 100 best unrated items find the movies they liked in the hold-out ratings.
WITH relevant AS (
    SELECT DISTINCT h.user_id, h.movie_id FROM holdout_ratings h
    WHERE h.rating >= 3.0 AND NOT isnan(h.rating)
      AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = h.user_id AND r.movie_id = h.movie_id)
      AND h.user_id IN (SELECT user_id FROM user_factors)
),
scored AS (
    SELECT u.user_id, i.item_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
    FROM user_factors u CROSS JOIN item_factors i
    WHERE u.user_id IN (SELECT user_id FROM relevant)
      AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = i.item_id)
),
ranked AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored
),
per_user AS (
    SELECT k, r.user_id, count(*) AS n, count(t.rank) AS hits, coalesce(sum(1 / log2(t.rank + 1)), 0) AS gain
    FROM relevant r CROSS JOIN (VALUES (20), (100)) AS lengths(k)
    LEFT JOIN ranked t ON t.user_id = r.user_id AND t.item_id = r.movie_id AND t.rank <= k
    GROUP BY k, r.user_id
)
SELECT lengths.k, count(user_id) AS users, avg(CASE WHEN hits > 0 THEN 1.0 WHEN hits = 0 THEN 0.0 END) AS hit_rate,
       avg(hits / lengths.k) AS precision, avg(hits / n) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(n, lengths.k) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
FROM (VALUES (20), (100)) AS lengths(k) LEFT JOIN per_user USING (k)
GROUP BY lengths.k
