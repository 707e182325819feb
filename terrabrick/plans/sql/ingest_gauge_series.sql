-- Distinct gauge rows with valid discharge and a known station, with coordinates.
SELECT s.station_id, obs_date, source, run_id, discharge, reported_at, st.latitude, st.longitude
FROM (SELECT DISTINCT * FROM gauge_series) s JOIN gauge_stations st USING (station_id)
WHERE discharge IS NOT NULL AND NOT isnan(discharge) AND discharge >= 0
