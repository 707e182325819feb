-- Daily rain over all cells that drain to each gauge's cell, walked cell by cell.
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
g AS (SELECT x0, y0, dx, dy FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1),
st AS (SELECT station_id, CAST(floor((longitude - s.x0) / s.dx) AS BIGINT) AS px,
              CAST(floor((latitude - s.y0) / s.dy) AS BIGINT) AS py
       FROM gauge_stations, s WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
up AS (SELECT station_id,
              6371008.8 * 6371008.8 * abs(s.dx) * pi() / 180
                  * abs(sin(radians(s.y0 + sy * s.dy)) - sin(radians(s.y0 + (sy + 1) * s.dy))) AS m2,
              CAST(floor((s.x0 + (sx + 0.5) * s.dx - g.x0) / (8 * g.dx)) AS BIGINT) AS rx,
              CAST(floor((s.y0 + (sy + 0.5) * s.dy - g.y0) / (8 * g.dy)) AS BIGINT) AS ry
       FROM walk JOIN st ON st.px = cx AND st.py = cy, s, g),
days AS (SELECT px, py, month_start + CAST(substr(band, 6) AS INT) - 1 AS date, CAST(mm AS DOUBLE) AS mm
         FROM (UNPIVOT rain_brick ON COLUMNS('band_.*') INTO NAME band VALUE mm)
         WHERE NOT isnan(mm) AND mm >= 0 AND CAST(substr(band, 6) AS INT) <= day(last_day(month_start)))
SELECT station_id, date, sum(mm * m2) / sum(m2) AS rain_mm, sum(mm / 1000 * m2) AS volume_m3, count(*) AS n_cells
FROM up JOIN days ON px = rx AND py = ry GROUP BY station_id, date
