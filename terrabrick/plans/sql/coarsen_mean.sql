-- Mean of valid B8 of the widest scene's distinct pixels per 4 x 4 block.
WITH px AS (SELECT DISTINCT ON (px, py) px, py, B8 FROM band_pixels WHERE scene_id = (SELECT scene_id FROM band_pixels GROUP BY scene_id ORDER BY count(*) DESC, scene_id LIMIT 1)),
v AS (SELECT px, py, CASE WHEN NOT isnan(B8) AND B8 BETWEEN 0 AND 10000 THEN B8 END AS v FROM px)
SELECT CAST(floor(px / 4) AS BIGINT) AS cx, CAST(floor(py / 4) AS BIGINT) AS cy, avg(v) AS value,
       count(v) AS n
FROM v WHERE v IS NOT NULL GROUP BY 1, 2
