-- Monthly tmmx in degrees at (34.05, 0.97) for 2023-2024.
WITH s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'tmmx' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
c AS (SELECT DISTINCT ON (ts) ts, value FROM layer_cells, s
      WHERE layer_id = 'tmmx' AND px = CAST(floor((34.05 - s.x0) / s.dx) AS BIGINT)
        AND py = CAST(floor((0.97 - s.y0) / s.dy) AS BIGINT)
        AND ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
SELECT ts, value * s.scale_factor AS tmmx_c FROM c, s WHERE value IS NOT NULL AND NOT isnan(value)
