-- Scenes of optical_l2a acquired in 2023 strictly under 30% cloud, once each.
SELECT DISTINCT scene_id, acquired, cloud_pct
FROM scene_catalog
WHERE lower(trim(collection)) = 'optical_l2a'
  AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01'
  AND cloud_pct < 30
