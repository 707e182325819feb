-- Six statistics per zone of the NDVI of the 2023 low-cloud median composite.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01' AND cloud_pct < 30),
zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
px AS (SELECT DISTINCT scene_id, px, py, B4, B8 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM sel)),
v AS (SELECT px, py, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8 FROM px),
m AS (SELECT px, py, quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8 FROM v
      GROUP BY px, py HAVING count(B4) + count(B8) > 0),
nd AS (SELECT px * 1000003 + py AS id, g.x0 + (px + 0.5) * g.dx AS x, g.y0 + (py + 0.5) * g.dy AS y,
              CASE WHEN B8 + B4 <> 0 THEN (B8 - B4) / (B8 + B4) END AS value FROM m, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM nd p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
st AS (SELECT ins.zone_id, avg(value) AS mean, sum(value) AS sum, min(value) AS min, max(value) AS max,
              stddev_pop(value) AS std, count(value) AS count
       FROM ins JOIN nd USING (id) GROUP BY ins.zone_id)
SELECT z.zone_id, mean, sum, min, max, std, coalesce(count, 0) AS count
FROM (SELECT DISTINCT zone_id FROM admin_zones) z LEFT JOIN st USING (zone_id)
