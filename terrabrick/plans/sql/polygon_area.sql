-- Zone areas on the sphere by the line integral of sin(lat) over dlon, holes subtracted.
WITH parts AS (SELECT zone_id, unnest(geom) AS poly FROM admin_zones WHERE geom IS NOT NULL),
rings AS (SELECT zone_id, unnest(poly) AS ring, unnest(range(len(poly))) AS k FROM parts),
terms AS (
  SELECT zone_id, k, ring, i,
         radians(ring[(i % n) + 1][1] - ring[((i - 2 + n) % n) + 1][1]) * sin(radians(ring[i][2])) AS t
  FROM (SELECT *, len(ring) AS n FROM rings), unnest(range(1, len(ring) + 1)) u(i)),
ra AS (SELECT zone_id, k, abs(sum(t)) / 2 * 6371008.8 * 6371008.8 AS m2 FROM terms GROUP BY zone_id, k, ring),
za AS (SELECT zone_id, sum(CASE WHEN k = 0 THEN m2 ELSE -m2 END) AS m2 FROM ra GROUP BY zone_id)
SELECT zone_id, m2 / 1e6 AS area_km2, m2 / 1e4 AS area_ha FROM za
