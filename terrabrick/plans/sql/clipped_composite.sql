-- 2023 low-cloud median of the bands, pixels inside the first country (ray cast).
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01' AND cloud_pct < 30),
zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND iso3 = (SELECT min(iso3) FROM admin_zones)),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
px AS (SELECT DISTINCT scene_id, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM sel)),
cells AS (SELECT DISTINCT px * 1000003 + py AS id, g.x0 + (px + 0.5) * g.dx AS x, g.y0 + (py + 0.5) * g.dy AS y
          FROM px, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
v AS (SELECT px, py, CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2, CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8, CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12 FROM px
      WHERE px * 1000003 + py IN (SELECT id FROM ins))
SELECT px, py, quantile_cont(B2, 0.5) AS B2, quantile_cont(B3, 0.5) AS B3, quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8, quantile_cont(B12, 0.5) AS B12 FROM v GROUP BY px, py
HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0
