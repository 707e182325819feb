-- Latest valid value per pixel and band; ties in time go to the larger scene id.
WITH sel AS (
  SELECT DISTINCT scene_id FROM scene_catalog
  WHERE lower(trim(collection)) = 'optical_l2a'
    AND acquired >= TIMESTAMP '2023-01-01' AND acquired < TIMESTAMP '2024-01-01'
    AND cloud_pct < 30),
px AS (SELECT DISTINCT scene_id, acquired, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM sel)),
v AS (
  SELECT px, py, acquired, scene_id,
    CASE WHEN NOT isnan(B2) AND B2 BETWEEN 0 AND 10000 THEN B2 END AS B2,
    CASE WHEN NOT isnan(B3) AND B3 BETWEEN 0 AND 10000 THEN B3 END AS B3,
    CASE WHEN NOT isnan(B4) AND B4 BETWEEN 0 AND 10000 THEN B4 END AS B4,
    CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS B8,
    CASE WHEN NOT isnan(B12) AND B12 BETWEEN 0 AND 10000 THEN B12 END AS B12
  FROM px)
SELECT px, py,
  arg_max(B2, struct_pack(a := acquired, s := scene_id)) FILTER (WHERE B2 IS NOT NULL) AS B2,
  arg_max(B3, struct_pack(a := acquired, s := scene_id)) FILTER (WHERE B3 IS NOT NULL) AS B3,
  arg_max(B4, struct_pack(a := acquired, s := scene_id)) FILTER (WHERE B4 IS NOT NULL) AS B4,
  arg_max(B8, struct_pack(a := acquired, s := scene_id)) FILTER (WHERE B8 IS NOT NULL) AS B8,
  arg_max(B12, struct_pack(a := acquired, s := scene_id)) FILTER (WHERE B12 IS NOT NULL) AS B12
FROM v GROUP BY px, py
HAVING count(B2) + count(B3) + count(B4) + count(B8) + count(B12) > 0
