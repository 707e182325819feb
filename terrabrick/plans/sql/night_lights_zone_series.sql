-- Monthly mean radiance of valid night_radiance cells per zone (centre rule).
WITH s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'night_radiance' AND band = 'avg_rad' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
c AS (SELECT DISTINCT ts, px, py, value FROM layer_cells
      WHERE layer_id = 'night_radiance' AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
cells AS (SELECT DISTINCT px * 1000003 + py AS id, s.x0 + (px + 0.5) * s.dx AS x, s.y0 + (py + 0.5) * s.dy AS y
          FROM c, s),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits)
SELECT ins.zone_id, c.ts, avg(value) AS mean_rad, count(*) AS n_cells
FROM c JOIN ins ON ins.id = c.px * 1000003 + c.py GROUP BY ins.zone_id, c.ts
