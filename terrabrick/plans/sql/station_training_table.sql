-- run_a simulation paired with current observations over 2020-2024.
WITH obs AS (
  SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'obs' ORDER BY station_id, obs_date, reported_at DESC),
sim AS (
  SELECT DISTINCT ON (station_id, run_id, obs_date) station_id, run_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'sim' ORDER BY station_id, run_id, obs_date, reported_at DESC)
SELECT sim.station_id, sim.obs_date, sim.discharge AS simulated, obs.discharge AS observed
FROM sim JOIN obs USING (station_id, obs_date)
WHERE sim.run_id = 'run_a' AND sim.discharge IS NOT NULL AND obs.discharge IS NOT NULL
  AND sim.obs_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
