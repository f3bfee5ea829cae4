-- Every stream line exactly once.
SELECT seq, arrived_at, sent_at, line FROM rating_events
