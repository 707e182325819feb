-- First five gauge rows by station, day, report time, source and run (NULL first).
SELECT * FROM gauge_series
ORDER BY station_id, obs_date, reported_at, source, run_id NULLS FIRST LIMIT 5
