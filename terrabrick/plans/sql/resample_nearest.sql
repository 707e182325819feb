-- tree_cover on the base grid: each base pixel takes the cell holding its centre.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'tree_cover' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells WHERE layer_id = 'tree_cover' AND ts IS NULL), bx AS (SELECT unnest(range(width)) AS px FROM g),
byy AS (SELECT unnest(range(height)) AS py FROM g),
t AS (SELECT bx.px, byy.py,
             CAST(floor((g.x0 + (bx.px + 0.5) * g.dx - s.x0) / s.dx) AS BIGINT) AS cx,
             CAST(floor((g.y0 + (byy.py + 0.5) * g.dy - s.y0) / s.dy) AS BIGINT) AS cy
      FROM bx, byy, g, s),
res AS (SELECT t.px, t.py, CASE WHEN isnan(c.value) THEN NULL ELSE c.value END AS value
        FROM t JOIN c ON c.px = t.cx AND c.py = t.cy)
SELECT px, py, value FROM res
