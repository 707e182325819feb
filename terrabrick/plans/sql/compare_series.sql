-- Bias, RMSE and Nash-Sutcliffe efficiency per station and run (2 pairs at least).
WITH obs AS (
  SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'obs' ORDER BY station_id, obs_date, reported_at DESC),
sim AS (
  SELECT DISTINCT ON (station_id, run_id, obs_date) station_id, run_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'sim' ORDER BY station_id, run_id, obs_date, reported_at DESC),
p AS (SELECT sim.station_id, sim.run_id, sim.discharge AS s, obs.discharge AS o
      FROM sim JOIN obs USING (station_id, obs_date)
      WHERE sim.discharge IS NOT NULL AND obs.discharge IS NOT NULL),
m AS (SELECT station_id, run_id, avg(o) AS mo FROM p GROUP BY 1, 2),
g AS (SELECT p.station_id, p.run_id, count(*) AS n, avg(s - o) AS bias, sqrt(avg((s - o) * (s - o))) AS rmse,
             sum((s - o) * (s - o)) AS sse, sum((o - mo) * (o - mo)) AS sst
      FROM p JOIN m USING (station_id, run_id) GROUP BY 1, 2)
SELECT station_id, run_id, n, bias, rmse, CASE WHEN sst > 0 THEN 1 - sse / sst END AS nse FROM g WHERE n >= 2
