-- elevation on the base grid by bilinear interpolation of four cell centres.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), s AS (SELECT x0, y0, dx, dy, width, height, scale_factor FROM layer_catalog WHERE layer_id = 'elevation' ORDER BY year NULLS FIRST, band NULLS FIRST, resample_method NULLS FIRST LIMIT 1), c AS (SELECT DISTINCT ON (px, py) px, py, value FROM layer_cells WHERE layer_id = 'elevation' AND ts IS NULL), bx AS (SELECT unnest(range(width)) AS px FROM g),
byy AS (SELECT unnest(range(height)) AS py FROM g),
t AS (SELECT bx.px, byy.py, (g.x0 + (bx.px + 0.5) * g.dx - s.x0) / s.dx - 0.5 AS u,
             (g.y0 + (byy.py + 0.5) * g.dy - s.y0) / s.dy - 0.5 AS w FROM bx, byy, g, s),
t2 AS (SELECT *, CAST(floor(u) AS BIGINT) AS i0, CAST(floor(w) AS BIGINT) AS j0 FROM t),
j AS (SELECT t2.px, t2.py, u - i0 AS fu, w - j0 AS fw,
             a.value AS v00, b.value AS v10, c2.value AS v01, d.value AS v11,
             (a.value IS NULL OR isnan(a.value) OR a.value = -32768) OR (b.value IS NULL OR isnan(b.value) OR b.value = -32768) OR (c2.value IS NULL OR isnan(c2.value) OR c2.value = -32768) OR (d.value IS NULL OR isnan(d.value) OR d.value = -32768) AS bad
      FROM t2 JOIN c a ON a.px = i0 AND a.py = j0 JOIN c b ON b.px = i0 + 1 AND b.py = j0
              JOIN c c2 ON c2.px = i0 AND c2.py = j0 + 1 JOIN c d ON d.px = i0 + 1 AND d.py = j0 + 1),
res AS (SELECT px, py, CASE WHEN NOT bad THEN (1 - fu) * (1 - fw) * v00 + fu * (1 - fw) * v10
                                 + (1 - fu) * fw * v01 + fu * fw * v11 END AS value FROM j)
SELECT px, py, value FROM res
