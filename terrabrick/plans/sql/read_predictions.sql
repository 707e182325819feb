-- Every simulation run: latest report per station, run and day.
SELECT DISTINCT ON (station_id, run_id, obs_date) station_id, run_id, obs_date, discharge
FROM gauge_series WHERE source = 'sim' ORDER BY station_id, run_id, obs_date, reported_at DESC
