-- Rating submissions of the API log as stream lines.
SELECT request_id AS event_id, requested_at AS ts,
       coalesce(user_param, 'undefined') || ' ' || coalesce(movie_param, 'undefined') || ' '
       || coalesce(rating_param, 'undefined') AS line
FROM api_requests WHERE route = '/api/rate'
