-- Zone count and vertex bounding box of the first country's zones with geometry.
WITH z AS (SELECT zone_id, geom FROM admin_zones WHERE iso3 = (SELECT min(iso3) FROM admin_zones) AND geom IS NOT NULL),
v AS (SELECT zone_id, unnest(flatten(flatten(geom))) AS p FROM z)
SELECT count(DISTINCT zone_id) AS n_zones, min(p[1]) AS xmin, min(p[2]) AS ymin, max(p[1]) AS xmax,
       max(p[2]) AS ymax FROM v
