-- Six statistics per zone of pop_count summed to the base grid; empty zones count 0.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'pop_count' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells WHERE layer_id = 'pop_count' AND ts IS NULL),
m AS (SELECT CAST(floor((s.x0 + (c.px + 0.5) * s.dx - g.x0) / g.dx) AS BIGINT) AS px,
             CAST(floor((s.y0 + (c.py + 0.5) * s.dy - g.y0) / g.dy) AS BIGINT) AS py, value
      FROM c, s, g WHERE value IS NOT NULL AND NOT isnan(value)),
res AS (SELECT m.px, m.py, sum(value) AS value, count(*) AS n_cells FROM m, g
        WHERE m.px >= 0 AND m.py >= 0 AND m.px < g.width AND m.py < g.height GROUP BY m.px, m.py), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
cells AS (SELECT res.px * 1000003 + res.py AS id, g.x0 + (res.px + 0.5) * g.dx AS x,
                 g.y0 + (res.py + 0.5) * g.dy AS y,
                 CASE WHEN isnan(res.value) THEN NULL ELSE res.value END AS value FROM res, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
st AS (SELECT ins.zone_id, avg(value) AS mean, sum(value) AS sum, min(value) AS min, max(value) AS max,
              stddev_pop(value) AS std, count(value) AS count FROM ins JOIN cells USING (id)
       GROUP BY ins.zone_id)
SELECT z.zone_id, mean, sum, min, max, std, coalesce(count, 0) AS count
FROM (SELECT DISTINCT zone_id FROM admin_zones) z LEFT JOIN st USING (zone_id)
