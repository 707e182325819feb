-- One row per normalised level-3 name: member ids, their count and polygon count.
WITH z AS (SELECT zone_id, lower(nfc_normalize(trim(regexp_replace(nfc_normalize(adm3_name), '[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))) AS name_key, len(geom) AS np
           FROM admin_zones WHERE geom IS NOT NULL)
SELECT name_key, list_sort(list(zone_id)) AS zone_ids, count(*) AS n_zones, CAST(sum(np) AS BIGINT) AS n_polygons
FROM z GROUP BY name_key
