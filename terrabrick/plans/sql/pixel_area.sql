-- Spherical area of every base pixel present in band_pixels (R = 6371008.8 m).
WITH g AS (SELECT x0, y0, dx, dy FROM layer_catalog WHERE layer_id = 'base_optical' LIMIT 1),
p AS (SELECT DISTINCT px, py FROM band_pixels)
SELECT px, py,
  6371008.8 * 6371008.8 * abs(g.dx) * pi() / 180
    * abs(sin(radians(g.y0 + py * g.dy)) - sin(radians(g.y0 + (py + 1) * g.dy))) AS area_m2
FROM p, g
