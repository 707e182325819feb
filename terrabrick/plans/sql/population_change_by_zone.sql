-- Total population per zone in 2020 and 2023 and the change.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
p AS (SELECT DISTINCT ON (year, tile_id, px, py) * FROM population_bands WHERE year IN (2020, 2023)),
t AS (SELECT year, px, py, avg(CASE WHEN F_0 >= 0 THEN CAST(F_0 AS DOUBLE) ELSE 0 END + CASE WHEN F_1 >= 0 THEN CAST(F_1 AS DOUBLE) ELSE 0 END + CASE WHEN F_5 >= 0 THEN CAST(F_5 AS DOUBLE) ELSE 0 END + CASE WHEN F_10 >= 0 THEN CAST(F_10 AS DOUBLE) ELSE 0 END + CASE WHEN F_15 >= 0 THEN CAST(F_15 AS DOUBLE) ELSE 0 END + CASE WHEN F_20 >= 0 THEN CAST(F_20 AS DOUBLE) ELSE 0 END + CASE WHEN F_25 >= 0 THEN CAST(F_25 AS DOUBLE) ELSE 0 END + CASE WHEN F_30 >= 0 THEN CAST(F_30 AS DOUBLE) ELSE 0 END + CASE WHEN F_35 >= 0 THEN CAST(F_35 AS DOUBLE) ELSE 0 END + CASE WHEN F_40 >= 0 THEN CAST(F_40 AS DOUBLE) ELSE 0 END + CASE WHEN F_45 >= 0 THEN CAST(F_45 AS DOUBLE) ELSE 0 END + CASE WHEN F_50 >= 0 THEN CAST(F_50 AS DOUBLE) ELSE 0 END + CASE WHEN F_55 >= 0 THEN CAST(F_55 AS DOUBLE) ELSE 0 END + CASE WHEN F_60 >= 0 THEN CAST(F_60 AS DOUBLE) ELSE 0 END + CASE WHEN F_65 >= 0 THEN CAST(F_65 AS DOUBLE) ELSE 0 END + CASE WHEN F_70 >= 0 THEN CAST(F_70 AS DOUBLE) ELSE 0 END + CASE WHEN F_75 >= 0 THEN CAST(F_75 AS DOUBLE) ELSE 0 END + CASE WHEN F_80 >= 0 THEN CAST(F_80 AS DOUBLE) ELSE 0 END + CASE WHEN M_0 >= 0 THEN CAST(M_0 AS DOUBLE) ELSE 0 END + CASE WHEN M_1 >= 0 THEN CAST(M_1 AS DOUBLE) ELSE 0 END + CASE WHEN M_5 >= 0 THEN CAST(M_5 AS DOUBLE) ELSE 0 END + CASE WHEN M_10 >= 0 THEN CAST(M_10 AS DOUBLE) ELSE 0 END + CASE WHEN M_15 >= 0 THEN CAST(M_15 AS DOUBLE) ELSE 0 END + CASE WHEN M_20 >= 0 THEN CAST(M_20 AS DOUBLE) ELSE 0 END + CASE WHEN M_25 >= 0 THEN CAST(M_25 AS DOUBLE) ELSE 0 END + CASE WHEN M_30 >= 0 THEN CAST(M_30 AS DOUBLE) ELSE 0 END + CASE WHEN M_35 >= 0 THEN CAST(M_35 AS DOUBLE) ELSE 0 END + CASE WHEN M_40 >= 0 THEN CAST(M_40 AS DOUBLE) ELSE 0 END + CASE WHEN M_45 >= 0 THEN CAST(M_45 AS DOUBLE) ELSE 0 END + CASE WHEN M_50 >= 0 THEN CAST(M_50 AS DOUBLE) ELSE 0 END + CASE WHEN M_55 >= 0 THEN CAST(M_55 AS DOUBLE) ELSE 0 END + CASE WHEN M_60 >= 0 THEN CAST(M_60 AS DOUBLE) ELSE 0 END + CASE WHEN M_65 >= 0 THEN CAST(M_65 AS DOUBLE) ELSE 0 END + CASE WHEN M_70 >= 0 THEN CAST(M_70 AS DOUBLE) ELSE 0 END + CASE WHEN M_75 >= 0 THEN CAST(M_75 AS DOUBLE) ELSE 0 END + CASE WHEN M_80 >= 0 THEN CAST(M_80 AS DOUBLE) ELSE 0 END) AS total FROM p GROUP BY year, px, py),
cells AS (SELECT DISTINCT px * 1000003 + py AS id, g.x0 + (px + 0.5) * g.dx AS x, g.y0 + (py + 0.5) * g.dy AS y
          FROM t, g),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cells p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
st AS (SELECT ins.zone_id, sum(total) FILTER (WHERE year = 2020) AS a, sum(total) FILTER (WHERE year = 2023) AS b
       FROM ins JOIN t ON ins.id = t.px * 1000003 + t.py GROUP BY ins.zone_id)
SELECT z.zone_id, coalesce(a, 0) AS pop_2020, coalesce(b, 0) AS pop_2023, coalesce(b, 0) - coalesce(a, 0) AS change
FROM (SELECT DISTINCT zone_id FROM admin_zones) z LEFT JOIN st USING (zone_id)
