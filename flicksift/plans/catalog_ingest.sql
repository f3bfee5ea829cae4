-- One row per movie with its genre list and external ids.
SELECT m.movie_id AS item_id, m.title,
       CASE WHEN m.genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
       l.imdb_id, l.tmdb_id
FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
