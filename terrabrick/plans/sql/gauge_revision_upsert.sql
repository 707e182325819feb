-- Per station, day, source and run the row with the latest reported_at.
SELECT DISTINCT ON (station_id, obs_date, source, run_id) station_id, obs_date, source, run_id, discharge, reported_at
FROM gauge_series ORDER BY station_id, obs_date, source, run_id, reported_at DESC
