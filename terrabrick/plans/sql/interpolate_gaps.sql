-- Daily observed discharge from first to last date, inner gaps filled linearly.
WITH obs AS (
  SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'obs' ORDER BY station_id, obs_date, reported_at DESC),
sim AS (
  SELECT DISTINCT ON (station_id, run_id, obs_date) station_id, run_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'sim' ORDER BY station_id, run_id, obs_date, reported_at DESC),
b AS (SELECT station_id, min(obs_date) AS d0, max(obs_date) AS d1 FROM obs GROUP BY 1),
days AS (SELECT station_id, CAST(unnest(range(d0, d1 + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM b),
f AS (SELECT days.station_id, days.obs_date, obs.discharge AS v FROM days LEFT JOIN obs USING (station_id, obs_date)),
n AS (SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN obs_date END IGNORE NULLS) OVER w1 AS pd,
        last_value(v IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN v IS NOT NULL THEN obs_date END IGNORE NULLS) OVER w2 AS nd,
        first_value(v IGNORE NULLS) OVER w2 AS nv
      FROM f
      WINDOW w1 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, obs_date,
       CASE WHEN v IS NOT NULL THEN v
            WHEN pd IS NOT NULL AND nd IS NOT NULL
            THEN pv + (nv - pv) * (CAST(obs_date - pd AS DOUBLE) / CAST(nd - pd AS DOUBLE)) END AS discharge,
       v IS NULL AND pd IS NOT NULL AND nd IS NOT NULL AS filled
FROM n
