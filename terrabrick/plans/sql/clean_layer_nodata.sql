-- Layer cells once each; NULL, NaN and fill values become NULL.
SELECT DISTINCT layer_id, ts, px, py,
  CASE WHEN isnan(value) OR value IN (-32768, -9999, -99999) THEN NULL ELSE value END AS value
FROM layer_cells
