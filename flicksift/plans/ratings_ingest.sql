-- Usable rating rows (rating neither null nor NaN), typed, with epoch seconds as UTC time.
SELECT user_id, movie_id AS item_id, rating, to_timestamp(rated_at) AS ts
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
