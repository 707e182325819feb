-- 2023 low-cloud composite bands under each labelled land-cover point, all bands present.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), c_sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01' AND cloud_pct < 30),
c_px AS (SELECT DISTINCT scene_id, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM c_sel)),
c_v AS (SELECT px, py, CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2, CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8, CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12 FROM c_px),
c AS (SELECT px, py, quantile_cont(B2, 0.5) AS B2, quantile_cont(B3, 0.5) AS B3, quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8, quantile_cont(B12, 0.5) AS B12 FROM c_v GROUP BY px, py
      HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0),
p AS (SELECT DISTINCT ON (point_id) point_id, x, y, label FROM training_points
      WHERE task = 'landcover' AND label IS NOT NULL)
SELECT p.point_id, p.label, c.B2, c.B3, c.B4, c.B8, c.B12 FROM p, g JOIN c
  ON c.px = CAST(floor((p.x - g.x0) / g.dx) AS BIGINT) AND c.py = CAST(floor((p.y - g.y0) / g.dy) AS BIGINT)
WHERE c.B2 IS NOT NULL AND c.B3 IS NOT NULL AND c.B4 IS NOT NULL AND c.B8 IS NOT NULL AND c.B12 IS NOT NULL
