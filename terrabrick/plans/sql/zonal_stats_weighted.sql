-- Coverage-weighted statistics of summed pop_count: 16 sub-samples per pixel.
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
v AS (SELECT px, py, value FROM res WHERE value IS NOT NULL AND NOT isnan(value)),
subs AS (SELECT (v.px * 1000003 + v.py) * 16 + (i * 4 + j) AS id, v.px, v.py,
                g.x0 + (v.px + (2 * i + 1) / 8.0) * g.dx AS x, g.y0 + (v.py + (2 * j + 1) / 8.0) * g.dy AS y
         FROM v, g, range(4) a(i), range(4) b(j)),
sin_hits AS (
  SELECT p.id, e.zone_id, e.part FROM subs p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
sin AS (SELECT DISTINCT id, zone_id FROM sin_hits),
wts AS (SELECT s.zone_id, subs.px, subs.py, count(*) / 16.0 AS w FROM sin s JOIN subs USING (id)
        GROUP BY s.zone_id, subs.px, subs.py),
cen AS (SELECT v.px * 1000003 + v.py AS id, v.px, v.py, v.value, g.x0 + (v.px + 0.5) * g.dx AS x,
               g.y0 + (v.py + 0.5) * g.dy AS y FROM v, g),
cin_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cen p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
cin AS (SELECT DISTINCT id, zone_id FROM cin_hits),
ws AS (SELECT wts.zone_id, sum(w * value) AS sum, sum(w) AS sw FROM wts JOIN v USING (px, py)
       GROUP BY wts.zone_id),
cs AS (SELECT cin.zone_id, min(value) AS min, max(value) AS max, stddev_pop(value) AS stdDev,
              count(*) AS count FROM cin JOIN cen USING (id) GROUP BY cin.zone_id)
SELECT z.zone_id, ws.sum / ws.sw AS mean, ws.sum, cs.min, cs.max, cs.stdDev, coalesce(cs.count, 0) AS count
FROM (SELECT DISTINCT zone_id FROM admin_zones) z LEFT JOIN ws USING (zone_id) LEFT JOIN cs USING (zone_id)
