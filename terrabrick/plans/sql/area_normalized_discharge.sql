-- Current observed discharge as runoff depth in mm per day over the catchment.
WITH RECURSIVE e AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells
      WHERE layer_id = 'elevation' AND ts IS NULL),
v AS (SELECT px, py, value AS z FROM e WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -32768),
dirs AS (SELECT * FROM (VALUES (0, 0, -1), (1, 1, -1), (2, 1, 0), (3, 1, 1), (4, 0, 1), (5, -1, 1),
                               (6, -1, 0), (7, -1, -1)) d(k, ox, oy)),
cand AS (SELECT a.px, a.py, d.k, a.px + d.ox AS qx, a.py + d.oy AS qy,
                (a.z - b.z) / CASE WHEN d.ox <> 0 AND d.oy <> 0 THEN sqrt(2) ELSE 1 END AS drop
         FROM v a JOIN dirs d ON TRUE JOIN v b ON b.px = a.px + d.ox AND b.py = a.py + d.oy),
fd AS (SELECT DISTINCT ON (px, py) px AS src_px, py AS src_py, qx AS dst_px, qy AS dst_py FROM cand
       WHERE drop > 0 ORDER BY px, py, drop DESC, k),
walk AS (SELECT px AS sx, py AS sy, px AS cx, py AS cy FROM v
         UNION ALL
         SELECT w.sx, w.sy, fd.dst_px, fd.dst_py FROM walk w JOIN fd ON fd.src_px = w.cx AND fd.src_py = w.cy),
s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'elevation' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
acc AS (SELECT cx AS px, cy AS py, count(*) AS n,
               sum(6371008.8 * 6371008.8 * abs(s.dx) * pi() / 180
                   * abs(sin(radians(s.y0 + sy * s.dy)) - sin(radians(s.y0 + (sy + 1) * s.dy))) / 1e6) AS km2
        FROM walk, s GROUP BY cx, cy),
st AS (SELECT station_id,
              CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                   THEN CAST(floor((longitude - s.x0) / s.dx) AS BIGINT) END AS px,
              CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                   THEN CAST(floor((latitude - s.y0) / s.dy) AS BIGINT) END AS py
       FROM gauge_stations, s),
ca AS (SELECT st.station_id, acc.km2 AS catchment_km2, acc.n AS n_cells FROM st LEFT JOIN acc USING (px, py)), obs AS (
  SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'obs' ORDER BY station_id, obs_date, reported_at DESC),
sim AS (
  SELECT DISTINCT ON (station_id, run_id, obs_date) station_id, run_id, obs_date,
         CASE WHEN NOT isnan(discharge) AND discharge >= 0 THEN discharge END AS discharge
  FROM gauge_series WHERE source = 'sim' ORDER BY station_id, run_id, obs_date, reported_at DESC)
SELECT obs.station_id, obs.obs_date, obs.discharge,
       obs.discharge * 86400 / (ca.catchment_km2 * 1e6) * 1000 AS runoff_mm
FROM obs JOIN ca USING (station_id)
WHERE obs.discharge IS NOT NULL AND ca.catchment_km2 IS NOT NULL AND ca.catchment_km2 > 0
