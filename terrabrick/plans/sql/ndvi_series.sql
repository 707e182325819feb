-- Mean NDVI per scene of clear pixels inside the first country, 2020-2024.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND iso3 = (SELECT min(iso3) FROM admin_zones)),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3), pq AS (SELECT p.*, s.cs, coalesce(s.cs >= 0.5, false) AS clear
       FROM (SELECT DISTINCT * FROM band_pixels) p
       LEFT JOIN (SELECT DISTINCT scene_id, px, py, cs FROM cloud_scores) s USING (scene_id, px, py)),
px AS (SELECT * FROM pq WHERE acquired >= TIMESTAMP '2020-01-01' AND acquired < TIMESTAMP '2025-01-01'),
cells AS (SELECT DISTINCT px * 1000003 + py AS id, g.x0 + (px + 0.5) * g.dx AS x, g.y0 + (py + 0.5) * g.dy AS y
          FROM px, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
b AS (SELECT scene_id, acquired,
             CASE WHEN clear AND NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4,
             CASE WHEN clear AND NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8
      FROM px WHERE px * 1000003 + py IN (SELECT id FROM ins)),
v AS (SELECT scene_id, acquired, CASE WHEN B8 + B4 <> 0 THEN (B8 - B4) / (B8 + B4) END AS v FROM b)
SELECT scene_id, min(acquired) AS acquired, avg(v) AS mean_ndvi, count(v) AS n_pixels FROM v GROUP BY scene_id
