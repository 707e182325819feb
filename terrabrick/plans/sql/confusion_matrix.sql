-- Reference point labels against the land_class cell holding each point.
WITH s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'land_class' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1),
c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells
      WHERE layer_id = 'land_class' AND ts IS NULL AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT DISTINCT ON (point_id) point_id, x, y, label FROM training_points WHERE task = 'landcover'),
pairs AS (SELECT p.label AS actual, CAST(c.value AS INTEGER) AS predicted FROM p, s JOIN c
          ON c.px = CAST(floor((p.x - s.x0) / s.dx) AS BIGINT) AND c.py = CAST(floor((p.y - s.y0) / s.dy) AS BIGINT)
          WHERE p.label IS NOT NULL),
cm AS (SELECT actual, predicted, count(*) AS n FROM pairs GROUP BY actual, predicted)
SELECT actual, predicted, n FROM cm
