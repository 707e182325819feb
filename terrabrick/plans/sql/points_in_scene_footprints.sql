-- Sightings per scene whose footprint holds them on the acquisition day.
WITH s AS (SELECT DISTINCT ON (obs_id) obs_id, longitude, latitude, CAST(observed_at AS DATE) AS day
           FROM sightings WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
c AS (SELECT DISTINCT ON (scene_id) scene_id, footprint, CAST(acquired AS DATE) AS day
      FROM scene_catalog WHERE footprint IS NOT NULL)
SELECT c.scene_id, count(*) AS n_obs FROM s JOIN c ON s.day = c.day
WHERE s.longitude BETWEEN c.footprint.xmin AND c.footprint.xmax
  AND s.latitude BETWEEN c.footprint.ymin AND c.footprint.ymax
GROUP BY c.scene_id
