-- Each sighting with the lowest-id zone holding it (ray cast); NULL outside.
WITH zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
s AS (SELECT DISTINCT ON (obs_id) * FROM sightings),
pts AS (SELECT obs_id AS id, longitude AS x, latitude AS y FROM s
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
ins_hits AS (
  SELECT p.id, e.zone_id, e.part FROM pts p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
ins AS (SELECT DISTINCT id, zone_id FROM ins_hits),
lab AS (SELECT id AS obs_id, min(zone_id) AS zone_id FROM ins GROUP BY id),
ls AS (SELECT s.*, lab.zone_id, z.iso3, z.adm3_name FROM s LEFT JOIN lab USING (obs_id)
       LEFT JOIN admin_zones z ON z.zone_id = lab.zone_id)
SELECT obs_id, zone_id, iso3, adm3_name FROM ls
