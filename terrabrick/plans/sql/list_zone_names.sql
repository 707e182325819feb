-- Zones of the first country with their level-3 names as stored.
SELECT zone_id, adm3_name FROM admin_zones WHERE iso3 = (SELECT min(iso3) FROM admin_zones)
