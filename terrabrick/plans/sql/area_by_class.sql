-- Square km and cell count per land_class value inside the first country.
WITH s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'land_class' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells
      WHERE layer_id = 'land_class' AND ts IS NULL AND value IS NOT NULL AND NOT isnan(value)),
cells AS (SELECT px * 1000003 + py AS id, px, py, CAST(value AS INTEGER) AS class,
                 s.x0 + (px + 0.5) * s.dx AS x, s.y0 + (py + 0.5) * s.dy AS y,
                 6371008.8 * 6371008.8 * abs(s.dx) * pi() / 180
                   * abs(sin(radians(s.y0 + py * s.dy)) - sin(radians(s.y0 + (py + 1) * s.dy))) AS a
          FROM c, s), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND iso3 = (SELECT min(iso3) FROM admin_zones)),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3), ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits)
SELECT class, sum(a) / 1e6 AS area_km2, count(*) AS n_cells FROM cells
WHERE id IN (SELECT id FROM ins) GROUP BY class
