-- Hectares inside the first country where NBR fell by more than 0.2 across the default fire.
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
w AS (SELECT px, py, acquired >= TIMESTAMP '2022-12-12' AND acquired < TIMESTAMP '2023-02-12' AS before,
             CASE WHEN clear AND NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8,
             CASE WHEN clear AND NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12
      FROM pq WHERE (acquired >= TIMESTAMP '2022-12-12' AND acquired < TIMESTAMP '2023-02-12')
                 OR (acquired >= TIMESTAMP '2023-02-20' AND acquired < TIMESTAMP '2023-03-20')),
m AS (SELECT px, py,
             quantile_cont(B8, 0.5) FILTER (WHERE before) AS b80, quantile_cont(B12, 0.5) FILTER (WHERE before) AS b120,
             quantile_cont(B8, 0.5) FILTER (WHERE NOT before) AS b81, quantile_cont(B12, 0.5) FILTER (WHERE NOT before) AS b121
      FROM w GROUP BY px, py),
d AS (SELECT px, py, CASE WHEN b80 + b120 <> 0 THEN (b80 - b120) / (b80 + b120) END
                   - CASE WHEN b81 + b121 <> 0 THEN (b81 - b121) / (b81 + b121) END AS dnbr FROM m),
cells AS (SELECT px * 1000003 + py AS id, px, py, dnbr, g.x0 + (px + 0.5) * g.dx AS x,
                 g.y0 + (py + 0.5) * g.dy AS y,
                 6371008.8 * 6371008.8 * abs(g.dx) * pi() / 180
                   * abs(sin(radians(g.y0 + py * g.dy)) - sin(radians(g.y0 + (py + 1) * g.dy))) AS a
          FROM d, g WHERE dnbr > 0.2),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits)
SELECT coalesce(sum(a), 0) / 1e4 AS burned_ha, count(*) AS n_burned FROM cells WHERE id IN (SELECT id FROM ins)
