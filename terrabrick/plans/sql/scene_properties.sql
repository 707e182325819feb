-- Tags of each scene as key and value, the last of a key, and the scene's year.
WITH s AS (SELECT DISTINCT ON (scene_id) scene_id, acquired, tags FROM scene_catalog),
t AS (SELECT scene_id, acquired, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM s),
k AS (SELECT scene_id, acquired, split_part(tag, '=', 1) AS key,
             CASE WHEN instr(tag, '=') > 0 THEN substr(tag, instr(tag, '=') + 1) END AS value, place
      FROM t WHERE tag IS NOT NULL)
SELECT scene_id, acquired, key, value FROM k WHERE key <> 'year'
QUALIFY row_number() OVER (PARTITION BY scene_id, key ORDER BY place DESC) = 1
UNION ALL SELECT scene_id, acquired, 'year', CAST(year(acquired) AS VARCHAR) FROM s
