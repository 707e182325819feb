-- Zonal statistics of bilinear elevation, NULL as 0, all rounded half away to 4 places.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'elevation' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells WHERE layer_id = 'elevation' AND ts IS NULL), bx AS (SELECT unnest(range(width)) AS px FROM g),
byy AS (SELECT unnest(range(height)) AS py FROM g),
t AS (SELECT bx.px, byy.py, (g.x0 + (bx.px + 0.5) * g.dx - s.x0) / s.dx - 0.5 AS u,
             (g.y0 + (byy.py + 0.5) * g.dy - s.y0) / s.dy - 0.5 AS w FROM bx, byy, g, s),
t2 AS (SELECT *, CAST(floor(u) AS BIGINT) AS i0, CAST(floor(w) AS BIGINT) AS j0 FROM t),
j AS (SELECT t2.px, t2.py, u - i0 AS fu, w - j0 AS fw,
             a.value AS v00, b.value AS v10, c2.value AS v01, d.value AS v11,
             (a.value IS NULL OR isnan(a.value) OR a.value = -32768) OR (b.value IS NULL OR isnan(b.value) OR b.value = -32768) OR (c2.value IS NULL OR isnan(c2.value) OR c2.value = -32768) OR (d.value IS NULL OR isnan(d.value) OR d.value = -32768) AS bad
      FROM t2 JOIN c a ON a.px = i0 AND a.py = j0 JOIN c b ON b.px = i0 + 1 AND b.py = j0
              JOIN c c2 ON c2.px = i0 AND c2.py = j0 + 1 JOIN c d ON d.px = i0 + 1 AND d.py = j0 + 1),
res AS (SELECT px, py, CASE WHEN NOT bad THEN (1 - fu) * (1 - fw) * v00 + fu * (1 - fw) * v10
                                 + (1 - fu) * fw * v01 + fu * fw * v11 END AS value FROM j), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
cells AS (SELECT res.px * 1000003 + res.py AS id, g.x0 + (res.px + 0.5) * g.dx AS x,
                 g.y0 + (res.py + 0.5) * g.dy AS y, value FROM res, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
st AS (SELECT ins.zone_id, avg(value) AS mean, sum(value) AS sum, min(value) AS min, max(value) AS max,
              stddev_pop(value) AS std, count(value) AS count FROM ins JOIN cells USING (id)
       GROUP BY ins.zone_id)
SELECT z.zone_id, CAST(round(CAST(coalesce(mean, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS mean, CAST(round(CAST(coalesce(sum, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS sum, CAST(round(CAST(coalesce(min, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS min, CAST(round(CAST(coalesce(max, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS max,
       CAST(round(CAST(coalesce(std, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS std, CAST(round(CAST(coalesce(count, 0) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS count
FROM (SELECT DISTINCT zone_id FROM admin_zones) z LEFT JOIN st USING (zone_id)
