-- Rating rows that cannot be trained on, with the reason.
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null rating' ELSE 'nan rating' END AS reason
FROM ratings
WHERE rating IS NULL OR isnan(rating)
