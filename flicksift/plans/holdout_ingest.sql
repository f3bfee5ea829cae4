-- Hold-out rows (movie first in the file) in user, item order.
SELECT user_id, movie_id AS item_id, rating
FROM holdout_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
