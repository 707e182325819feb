-- Every static catalogued layer on the base grid by its first valid method.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), withcells AS (SELECT DISTINCT layer_id FROM layer_cells WHERE ts IS NULL),
cat AS (SELECT DISTINCT layer_id, band, year, resample_method, x0, y0, dx, dy FROM layer_catalog
        WHERE layer_id IN (SELECT layer_id FROM withcells)),
valid AS (SELECT *, lower(trim(resample_method)) AS m FROM cat
          WHERE lower(trim(resample_method)) IN ('sum', 'nearest', 'bilinear', 'none')),
ent AS (SELECT DISTINCT ON (layer_id) layer_id AS layer, m, x0, y0, dx, dy FROM valid
        ORDER BY layer_id, year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST),
src AS (SELECT DISTINCT ON (layer_id, px, py) layer_id AS layer, px, py, value FROM layer_cells
        WHERE ts IS NULL AND layer_id IN (SELECT layer FROM ent)), bx AS (SELECT unnest(range(width)) AS px FROM g),
byy AS (SELECT unnest(range(height)) AS py FROM g),
nn_t AS (SELECT e.layer, bx.px, byy.py,
                CAST(floor((g.x0 + (bx.px + 0.5) * g.dx - e.x0) / e.dx) AS BIGINT) AS cx,
                CAST(floor((g.y0 + (byy.py + 0.5) * g.dy - e.y0) / e.dy) AS BIGINT) AS cy
         FROM ent e, bx, byy, g WHERE e.m = 'nearest'),
nn AS (SELECT t.layer, t.px, t.py, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value
       FROM nn_t t JOIN src s ON s.layer = t.layer AND s.px = t.cx AND s.py = t.cy),
bl_t AS (SELECT e.layer, bx.px, byy.py, (g.x0 + (bx.px + 0.5) * g.dx - e.x0) / e.dx - 0.5 AS u,
                (g.y0 + (byy.py + 0.5) * g.dy - e.y0) / e.dy - 0.5 AS w
         FROM ent e, bx, byy, g WHERE e.m = 'bilinear'),
bl_t2 AS (SELECT *, CAST(floor(u) AS BIGINT) AS i0, CAST(floor(w) AS BIGINT) AS j0 FROM bl_t),
bl_j AS (SELECT t.layer, t.px, t.py, u - i0 AS fu, w - j0 AS fw, a.value AS v00, b.value AS v10,
                c2.value AS v01, d.value AS v11,
                (a.value IS NULL OR isnan(a.value) OR a.value = -32768) OR (b.value IS NULL OR isnan(b.value) OR b.value = -32768) OR (c2.value IS NULL OR isnan(c2.value) OR c2.value = -32768) OR (d.value IS NULL OR isnan(d.value) OR d.value = -32768) AS bad
         FROM bl_t2 t
         JOIN src a ON a.layer = t.layer AND a.px = i0 AND a.py = j0
         JOIN src b ON b.layer = t.layer AND b.px = i0 + 1 AND b.py = j0
         JOIN src c2 ON c2.layer = t.layer AND c2.px = i0 AND c2.py = j0 + 1
         JOIN src d ON d.layer = t.layer AND d.px = i0 + 1 AND d.py = j0 + 1),
bl AS (SELECT layer, px, py, CASE WHEN NOT bad THEN (1 - fu) * (1 - fw) * v00 + fu * (1 - fw) * v10
                                  + (1 - fu) * fw * v01 + fu * fw * v11 END AS value FROM bl_j),
sm_m AS (SELECT s.layer, CAST(floor((e.x0 + (s.px + 0.5) * e.dx - g.x0) / g.dx) AS BIGINT) AS px,
                CAST(floor((e.y0 + (s.py + 0.5) * e.dy - g.y0) / g.dy) AS BIGINT) AS py, s.value
         FROM src s JOIN ent e ON e.layer = s.layer AND e.m = 'sum', g
         WHERE s.value IS NOT NULL AND NOT isnan(s.value)),
sm AS (SELECT layer, sm_m.px, sm_m.py, sum(value) AS value FROM sm_m, g
       WHERE sm_m.px >= 0 AND sm_m.py >= 0 AND sm_m.px < g.width AND sm_m.py < g.height
       GROUP BY layer, sm_m.px, sm_m.py),
nm AS (SELECT s.layer, s.px, s.py, s.value FROM src s JOIN ent e ON e.layer = s.layer AND e.m = 'none'),
aligned AS (SELECT * FROM nn UNION ALL SELECT * FROM bl UNION ALL SELECT * FROM sm UNION ALL SELECT * FROM nm)
SELECT layer AS layer_id, px, py, value FROM aligned WHERE value IS NOT NULL
