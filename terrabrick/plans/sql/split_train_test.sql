-- Uniform draw from the first 8 hex digits of md5('0:' || point_id); under 0.6 trains.
WITH p AS (SELECT DISTINCT point_id FROM training_points),
u AS (SELECT point_id, CAST(('0x' || substr(md5('0:' || CAST(point_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                        / 4294967296.0 AS u FROM p)
SELECT point_id, u, u < 0.6 AS train FROM u
