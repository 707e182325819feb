-- NDVI and burn ratio per distinct scene pixel from valid bands.
WITH px AS (SELECT DISTINCT scene_id, px, py, B4, B8, B12 FROM band_pixels),
v AS (
  SELECT scene_id, px, py,
    CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4,
    CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8,
    CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12
  FROM px)
SELECT scene_id, px, py,
  CASE WHEN B8 + B4 <> 0 THEN (B8 - B4) / (B8 + B4) END AS ndvi,
  CASE WHEN B8 + B12 <> 0 THEN (B8 - B12) / (B8 + B12) END AS nbr
FROM v
