-- A first append without a key: the history is the batch as it is.
SELECT station_id, obs_date, source, run_id, discharge, reported_at FROM gauge_series
