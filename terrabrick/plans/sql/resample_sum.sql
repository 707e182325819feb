-- pop_count summed into the base pixel holding each cell centre.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'pop_count' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells WHERE layer_id = 'pop_count' AND ts IS NULL),
m AS (SELECT CAST(floor((s.x0 + (c.px + 0.5) * s.dx - g.x0) / g.dx) AS BIGINT) AS px,
             CAST(floor((s.y0 + (c.py + 0.5) * s.dy - g.y0) / g.dy) AS BIGINT) AS py, value
      FROM c, s, g WHERE value IS NOT NULL AND NOT isnan(value)),
res AS (SELECT m.px, m.py, sum(value) AS value, count(*) AS n_cells FROM m, g
        WHERE m.px >= 0 AND m.py >= 0 AND m.px < g.width AND m.py < g.height GROUP BY m.px, m.py)
SELECT px, py, value, n_cells FROM res
