-- Area where valid B8 > 3000 over the widest scene's pixels inside the first country.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND iso3 = (SELECT min(iso3) FROM admin_zones)),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
px AS (SELECT DISTINCT ON (px, py) px, py, B8 FROM band_pixels WHERE scene_id = (SELECT scene_id FROM band_pixels GROUP BY scene_id ORDER BY count(*) DESC, scene_id LIMIT 1)),
cells AS (SELECT px * 1000003 + py AS id, px, py, g.x0 + (px + 0.5) * g.dx AS x,
                 g.y0 + (py + 0.5) * g.dy AS y,
                 CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 AND B8 > 3000 THEN 1 ELSE 0 END AS m,
                 6371008.8 * 6371008.8 * abs(g.dx) * pi() / 180
                   * abs(sin(radians(g.y0 + py * g.dy)) - sin(radians(g.y0 + (py + 1) * g.dy))) AS a
          FROM px, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
t AS (SELECT coalesce(sum(m * a), 0) AS area_m2, CAST(coalesce(sum(m), 0) AS BIGINT) AS n_pixels
      FROM cells WHERE id IN (SELECT id FROM ins))
SELECT area_m2, area_m2 / 1e6 AS area_km2, area_m2 / 1e4 AS area_ha, n_pixels FROM t
