-- Coverage-weighted statistics per zone for every (layer_id, band) catalogue entry.
WITH g AS (SELECT x0, y0, dx, dy, width, height FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1), zparts AS (
  SELECT zone_id, iso3, unnest(geom) AS poly, unnest(range(1, len(geom) + 1)) AS part
  FROM admin_zones WHERE geom IS NOT NULL AND TRUE),
zrings AS (SELECT zone_id, iso3, part, unnest(poly) AS ring FROM zparts),
edges AS (
  SELECT zone_id, iso3, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
  FROM zrings, unnest(range(1, len(ring) + 1)) t(i) WHERE len(ring) >= 3),
withcells AS (SELECT DISTINCT layer_id FROM layer_cells),
cat AS (SELECT DISTINCT layer_id, band, year, resample_method, x0, y0, dx, dy FROM layer_catalog
        WHERE layer_id IN (SELECT layer_id FROM withcells)),
firsts AS (SELECT DISTINCT ON (layer_id, band) *, lower(trim(resample_method)) AS m,
                  CASE WHEN band IS NULL THEN layer_id ELSE layer_id || '_' || band END AS layer
           FROM cat ORDER BY layer_id, band NULLS FIRST, year NULLS FIRST, resample_method NULLS FIRST),
ent AS (SELECT layer, layer_id, year, m, x0, y0, dx, dy FROM firsts
        WHERE m IN ('sum', 'nearest', 'bilinear', 'none')),
st_src AS (SELECT DISTINCT ON (e.layer, c.px, c.py) e.layer, c.px, c.py, c.value
           FROM layer_cells c JOIN ent e ON e.layer_id = c.layer_id WHERE c.ts IS NULL),
mo_src AS (SELECT e.layer, c.px, c.py, avg(CASE WHEN isnan(c.value) THEN NULL ELSE c.value END) AS value
           FROM (SELECT DISTINCT layer_id, ts, px, py, value FROM layer_cells WHERE ts IS NOT NULL) c
           JOIN ent e ON e.layer_id = c.layer_id AND (e.year IS NULL OR year(c.ts) = e.year)
           GROUP BY e.layer, c.px, c.py),
src AS (SELECT * FROM st_src UNION ALL SELECT * FROM mo_src),
bx AS (SELECT unnest(range(width)) AS px FROM g),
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
aligned AS (SELECT * FROM nn UNION ALL SELECT * FROM bl UNION ALL SELECT * FROM sm UNION ALL SELECT * FROM nm),
v AS (SELECT * FROM aligned WHERE value IS NOT NULL AND NOT isnan(value)),
pix AS (SELECT DISTINCT px, py FROM v),
subs AS (SELECT (pix.px * 1000003 + pix.py) * 16 + (i * 4 + j) AS id, pix.px, pix.py,
                g.x0 + (pix.px + (2 * i + 1) / 8.0) * g.dx AS x, g.y0 + (pix.py + (2 * j + 1) / 8.0) * g.dy AS y
         FROM pix, g, range(4) a(i), range(4) b(j)),
sin_hits AS (
  SELECT p.id, e.zone_id, e.part FROM subs p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
sin AS (SELECT DISTINCT id, zone_id FROM sin_hits),
wts AS (SELECT s.zone_id, subs.px, subs.py, count(*) / 16.0 AS w FROM sin s JOIN subs USING (id)
        GROUP BY s.zone_id, subs.px, subs.py),
cen AS (SELECT pix.px * 1000003 + pix.py AS id, pix.px, pix.py, g.x0 + (pix.px + 0.5) * g.dx AS x,
               g.y0 + (pix.py + 0.5) * g.dy AS y FROM pix, g),
cin_hits AS (
  SELECT p.id, e.zone_id, e.part FROM cen p JOIN edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY p.id, e.zone_id, e.part HAVING count(*) % 2 = 1),
cin AS (SELECT DISTINCT id, zone_id FROM cin_hits),
ws AS (SELECT wts.zone_id, v.layer, sum(w * value) AS sum, sum(w) AS sw FROM wts JOIN v USING (px, py)
       GROUP BY 1, 2),
cs AS (SELECT cin.zone_id, v.layer, min(value) AS min, max(value) AS max, stddev_pop(value) AS stdDev,
              count(*) AS count FROM cin JOIN cen USING (id) JOIN v USING (px, py) GROUP BY 1, 2),
keys AS (SELECT z.zone_id, z.adm3_name, e.layer FROM admin_zones z, (SELECT layer FROM ent) e)
SELECT keys.zone_id, keys.adm3_name, keys.layer, ws.sum / ws.sw AS mean, ws.sum, cs.min, cs.max, cs.stdDev,
       coalesce(cs.count, 0) AS count
FROM keys LEFT JOIN ws USING (zone_id, layer) LEFT JOIN cs USING (zone_id, layer)
