-- The stored and re-read feature table equals the merged land-cover set.
SELECT DISTINCT ON (point_id) point_id, batch, x, y, label FROM training_points
WHERE task = 'landcover' AND label IS NOT NULL
