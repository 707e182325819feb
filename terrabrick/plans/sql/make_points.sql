-- Sightings with coordinates as EPSG:4326 points and their base-grid position.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT DISTINCT ON (obs_id) * FROM sightings
                WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT obs_id, longitude AS x, latitude AS y, 'EPSG:4326' AS crs,
       CAST(floor((longitude - g.x0) / g.dx) AS BIGINT) AS px,
       CAST(floor((latitude - g.y0) / g.dy) AS BIGINT) AS py,
       floor((longitude - g.x0) / g.dx) >= 0 AND floor((latitude - g.y0) / g.dy) >= 0 AS on_grid
FROM s, g
