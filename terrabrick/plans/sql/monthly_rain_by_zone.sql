-- Mean monthly rain total of the coarse cells inside each zone.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3), long AS (
  SELECT px, py, month_start, n, CAST(month_start + (n - 1) * INTERVAL 1 DAY AS DATE) AS date,
         CASE WHEN NOT isnan(v) AND v >= 0 THEN CAST(v AS DOUBLE) END AS precipitation
  FROM (SELECT px, py, month_start, unnest([band_1, band_2, band_3, band_4, band_5, band_6, band_7, band_8, band_9, band_10, band_11, band_12, band_13, band_14, band_15, band_16, band_17, band_18, band_19, band_20, band_21, band_22, band_23, band_24, band_25, band_26, band_27, band_28, band_29, band_30, band_31]) AS v, unnest(range(1, 32)) AS n FROM rain_brick)
  WHERE n <= day(last_day(month_start))),
tot AS (SELECT px, py, month_start, sum(precipitation) AS total FROM long GROUP BY 1, 2, 3
        HAVING count(precipitation) > 0),
cells AS (SELECT DISTINCT px * 1000003 + py AS id, g.x0 + (px + 0.5) * g.dx * 8 AS x,
                 g.y0 + (py + 0.5) * g.dy * 8 AS y FROM tot, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits)
SELECT ins.zone_id, tot.month_start, avg(total) AS mean_mm, count(*) AS n_cells
FROM tot JOIN ins ON ins.id = tot.px * 1000003 + tot.py GROUP BY ins.zone_id, tot.month_start
