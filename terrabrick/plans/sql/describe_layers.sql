-- Each distinct catalogue row with pixel size in metres and distinct cell count.
WITH cat AS (SELECT DISTINCT * FROM layer_catalog),
n AS (SELECT layer_id, count(*) AS n_cells
      FROM (SELECT DISTINCT layer_id, ts, px, py FROM layer_cells) GROUP BY layer_id)
SELECT cat.layer_id, band, year, crs, resample_method,
       abs(dx) * 111319.49 * cos(radians(y0 + dy * height / 2.0)) AS pixel_m,
       coalesce(n.n_cells, 0) AS n_cells
FROM cat LEFT JOIN n USING (layer_id)
