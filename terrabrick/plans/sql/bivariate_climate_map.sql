-- Warm and wet classes of each rain cell in 2024, cut at the thirds of each variable.
WITH g AS (SELECT x0, y0, dx, dy FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1),
t AS (SELECT x0, y0, dx, dy, scale_factor FROM layer_catalog WHERE layer_id = 'tmmx'
      ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
days AS (UNPIVOT (SELECT * FROM rain_brick WHERE year(month_start) = 2024)
         ON COLUMNS('band_.*') INTO NAME band VALUE mm),
wet AS (SELECT px, py, sum(CAST(mm AS DOUBLE)) AS rain_mm FROM days
        WHERE NOT isnan(mm) AND mm >= 0 AND CAST(substr(band, 6) AS INT) <= day(last_day(month_start))
        GROUP BY px, py),
months AS (SELECT DISTINCT ON (ts, px, py) ts, px, py, value FROM layer_cells
           WHERE layer_id = 'tmmx' AND year(ts) = 2024),
warm AS (SELECT px, py, avg(value) AS v FROM months WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY px, py),
cells AS (SELECT wet.px, wet.py, warm.v * t.scale_factor AS tmax_c, wet.rain_mm FROM wet, g, t, warm
          WHERE warm.px = floor((g.x0 + (wet.px + 0.5) * 8 * g.dx - t.x0) / t.dx)
            AND warm.py = floor((g.y0 + (wet.py + 0.5) * 8 * g.dy - t.y0) / t.dy)),
cuts AS (SELECT quantile_cont(tmax_c, 1 / 3) AS t1, quantile_cont(tmax_c, 2 / 3) AS t2,
                quantile_cont(rain_mm, 1 / 3) AS r1, quantile_cont(rain_mm, 2 / 3) AS r2 FROM cells)
SELECT px, py, tmax_c, rain_mm,
       CASE WHEN tmax_c <= t1 + 1e-9 THEN '1' WHEN tmax_c <= t2 + 1e-9 THEN '2' ELSE '3' END || '-' ||
       CASE WHEN rain_mm <= r1 + 1e-9 THEN '1' WHEN rain_mm <= r2 + 1e-9 THEN '2' ELSE '3' END AS bi_class
FROM cells, cuts
