-- Every distinct pixel with its clear-sky score; bands masked unless cs >= 0.5.
WITH px AS (SELECT DISTINCT scene_id, acquired, px, py, B2, B3, B4, B8, B12 FROM band_pixels),
sc AS (SELECT DISTINCT scene_id, px, py, cs FROM cloud_scores),
j AS (SELECT px.*, sc.cs, coalesce(sc.cs >= 0.5, false) AS clear
      FROM px LEFT JOIN sc USING (scene_id, px, py))
SELECT scene_id, acquired, px, py,
  CASE WHEN clear AND NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2,
  CASE WHEN clear AND NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3,
  CASE WHEN clear AND NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4,
  CASE WHEN clear AND NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8,
  CASE WHEN clear AND NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12,
  cs, clear
FROM j
