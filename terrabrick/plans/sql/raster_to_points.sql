-- Valid elevation cells once each with their centre coordinates.
WITH s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'elevation' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells
      WHERE layer_id = 'elevation' AND ts IS NULL AND value IS NOT NULL AND NOT isnan(value)
        AND value NOT IN (-32768, -9999, -99999))
SELECT px, py, s.x0 + (px + 0.5) * s.dx AS x, s.y0 + (py + 0.5) * s.dy AS y, value FROM c, s
