-- Land-cover points once each with a label.
SELECT DISTINCT ON (point_id) point_id, batch, x, y, label FROM training_points
WHERE task = 'landcover' AND label IS NOT NULL
