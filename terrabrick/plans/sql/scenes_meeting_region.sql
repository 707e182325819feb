-- Scenes whose footprint shares a point with any zone polygon (vertex, corner or crossing).
WITH zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
sc AS (SELECT DISTINCT ON (scene_id) scene_id, acquired, footprint.xmin AS x0, footprint.ymin AS y0,
              footprint.xmax AS x1, footprint.ymax AS y1 FROM scene_catalog WHERE footprint IS NOT NULL),
vert AS (SELECT DISTINCT sc.scene_id FROM sc JOIN edges e
         ON e.x1 BETWEEN sc.x0 AND sc.x1 AND e.y1 BETWEEN sc.y0 AND sc.y1),
corners AS (SELECT scene_id * 4 + k AS id, scene_id, CASE WHEN k % 2 = 0 THEN x0 ELSE x1 END AS x,
                   CASE WHEN k < 2 THEN y0 ELSE y1 END AS y FROM sc, range(4) r(k)),
cin_hits AS (
  SELECT p.id, e.zone_id, e.part FROM corners p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
cin AS (SELECT DISTINCT id, zone_id FROM cin_hits),
cor AS (SELECT DISTINCT c.scene_id FROM cin JOIN corners c USING (id)),
sides AS (SELECT scene_id, x0 AS ax, y0 AS ay, x1 AS bx, y0 AS by_ FROM sc
          UNION ALL SELECT scene_id, x1, y0, x1, y1 FROM sc
          UNION ALL SELECT scene_id, x1, y1, x0, y1 FROM sc
          UNION ALL SELECT scene_id, x0, y1, x0, y0 FROM sc),
cross_ AS (SELECT DISTINCT s.scene_id FROM sides s JOIN edges e ON
             ((e.x2 - e.x1) * (s.ay - e.y1) - (e.y2 - e.y1) * (s.ax - e.x1))
           * ((e.x2 - e.x1) * (s.by_ - e.y1) - (e.y2 - e.y1) * (s.bx - e.x1)) <= 0
         AND ((s.bx - s.ax) * (e.y1 - s.ay) - (s.by_ - s.ay) * (e.x1 - s.ax))
           * ((s.bx - s.ax) * (e.y2 - s.ay) - (s.by_ - s.ay) * (e.x2 - s.ax)) <= 0)
SELECT scene_id, acquired FROM sc
WHERE scene_id IN (SELECT scene_id FROM vert UNION SELECT scene_id FROM cor UNION SELECT scene_id FROM cross_)
