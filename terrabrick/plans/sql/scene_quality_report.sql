-- Per scene: pixels delivered, scored, clear, with a valid B8; catalogue scenes included.
WITH px AS (SELECT DISTINCT scene_id, px, py, B8 FROM band_pixels),
sc AS (SELECT DISTINCT scene_id, px, py, cs FROM cloud_scores),
per AS (
  SELECT px.scene_id, count(*) AS n_pixels, count(sc.scene_id) AS n_scored,
         count(*) FILTER (WHERE sc.cs >= 0.5) AS n_clear,
         count(*) FILTER (WHERE NOT isnan(px.B8) AND px.B8 BETWEEN 0 AND 10000) AS n_valid_b8
  FROM px LEFT JOIN sc USING (scene_id, px, py) GROUP BY px.scene_id),
cat AS (SELECT DISTINCT scene_id, cloud_pct FROM scene_catalog)
SELECT coalesce(per.scene_id, cat.scene_id) AS scene_id, cat.scene_id IS NOT NULL AS in_catalog,
       cat.cloud_pct, coalesce(n_pixels, 0) AS n_pixels, coalesce(n_scored, 0) AS n_scored,
       coalesce(n_clear, 0) AS n_clear, coalesce(n_valid_b8, 0) AS n_valid_b8
FROM per FULL OUTER JOIN cat ON per.scene_id = cat.scene_id
