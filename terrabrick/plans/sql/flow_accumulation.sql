-- Cells draining through each cell (itself included), by walking every downstream path.
WITH RECURSIVE e AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells
      WHERE layer_id = 'elevation' AND ts IS NULL),
v AS (SELECT px, py, value AS z FROM e WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -32768),
dirs AS (SELECT * FROM (VALUES (0, 0, -1), (1, 1, -1), (2, 1, 0), (3, 1, 1), (4, 0, 1), (5, -1, 1),
                               (6, -1, 0), (7, -1, -1)) d(k, ox, oy)),
cand AS (SELECT a.px, a.py, d.k, a.px + d.ox AS qx, a.py + d.oy AS qy,
                (a.z - b.z) / CASE WHEN d.ox <> 0 AND d.oy <> 0 THEN sqrt(2) ELSE 1 END AS drop
         FROM v a JOIN dirs d ON TRUE JOIN v b ON b.px = a.px + d.ox AND b.py = a.py + d.oy),
fd AS (SELECT DISTINCT ON (px, py) px AS src_px, py AS src_py, qx AS dst_px, qy AS dst_py FROM cand
       WHERE drop > 0 ORDER BY px, py, drop DESC, k),
walk AS (SELECT px AS sx, py AS sy, px AS cx, py AS cy FROM v
         UNION ALL
         SELECT w.sx, w.sy, fd.dst_px, fd.dst_py FROM walk w JOIN fd ON fd.src_px = w.cx AND fd.src_py = w.cy)
SELECT cx AS px, cy AS py, CAST(count(*) AS DOUBLE) AS accumulation FROM walk GROUP BY cx, cy
