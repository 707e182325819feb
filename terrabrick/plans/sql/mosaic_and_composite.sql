-- Mosaic and median per pixel and band of scenes holding (34.08, 0.96), 2019-2024.
WITH sel AS (SELECT DISTINCT scene_id FROM scene_catalog
             WHERE acquired >= TIMESTAMP '2019-01-01' AND acquired < TIMESTAMP '2025-01-01'
               AND footprint.xmin <= 34.08 AND footprint.xmax >= 34.08
               AND footprint.ymin <= 0.96 AND footprint.ymax >= 0.96),
px AS (SELECT DISTINCT scene_id, acquired, px, py, B2, B3, B4, B8, B12 FROM band_pixels
       WHERE scene_id IN (SELECT scene_id FROM sel)),
long AS (SELECT scene_id, acquired, px, py, unnest(['B2', 'B3', 'B4', 'B8', 'B12']) AS band,
                unnest([B2, B3, B4, B8, B12]) AS v FROM px),
ok AS (SELECT * FROM long WHERE NOT isnan(v) AND v BETWEEN 0 AND 10000)
SELECT px, py, band, arg_max(v, struct_pack(a := acquired, s := scene_id)) AS mosaic,
       quantile_cont(v, 0.5) AS median
FROM ok GROUP BY px, py, band
