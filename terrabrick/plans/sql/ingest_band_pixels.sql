-- Distinct scene pixels with valid bands, catalogue collection, cloud and orphan flag.
WITH cat AS (SELECT DISTINCT scene_id, lower(trim(collection)) AS collection, cloud_pct FROM scene_catalog),
px AS (SELECT DISTINCT scene_id, acquired, px, py, B2, B3, B4, B8, B12, ingested_at FROM band_pixels),
clean AS (SELECT px.scene_id, acquired, px, py, CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2, CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8, CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12, ingested_at,
                 cat.collection, cat.cloud_pct, cat.scene_id IS NULL AS orphan
          FROM px LEFT JOIN cat USING (scene_id))
SELECT * FROM clean
