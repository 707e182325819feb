-- Median B8 of 2021 minus median B8 of 2023 where both exist.
WITH a_sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2021-01-01' AND acquired < TIMESTAMP '2022-01-01' AND cloud_pct < 30),
a_px AS (SELECT DISTINCT scene_id, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM a_sel)),
a_v AS (SELECT px, py, CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2, CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8, CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12 FROM a_px),
a AS (SELECT px, py, quantile_cont(B2, 0.5) AS B2, quantile_cont(B3, 0.5) AS B3, quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8, quantile_cont(B12, 0.5) AS B12 FROM a_v GROUP BY px, py
      HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0), b_sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01' AND cloud_pct < 30),
b_px AS (SELECT DISTINCT scene_id, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM b_sel)),
b_v AS (SELECT px, py, CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2, CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3, CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8, CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12 FROM b_px),
b AS (SELECT px, py, quantile_cont(B2, 0.5) AS B2, quantile_cont(B3, 0.5) AS B3, quantile_cont(B4, 0.5) AS B4, quantile_cont(B8, 0.5) AS B8, quantile_cont(B12, 0.5) AS B12 FROM b_v GROUP BY px, py
      HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0)
SELECT a.px, a.py, a.B8 AS before, b.B8 AS after, a.B8 - b.B8 AS diff
FROM a JOIN b ON a.px = b.px AND a.py = b.py WHERE a.B8 IS NOT NULL AND b.B8 IS NOT NULL
