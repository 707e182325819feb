-- After the whole stream, the incremental composite equals the batch median composite.
WITH sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01'
    AND cloud_pct < 30),
px AS (SELECT DISTINCT scene_id, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM sel)),
v AS (
  SELECT px, py,
    CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2,
    CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3,
    CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4,
    CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8,
    CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12
  FROM px)
SELECT px, py, quantile_cont(B2, 0.5) AS B2, quantile_cont(B3, 0.5) AS B3,
       quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8,
       quantile_cont(B12, 0.5) AS B12, count(*) AS n_scenes
FROM v GROUP BY px, py
HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0
