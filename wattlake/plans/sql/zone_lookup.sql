SELECT d.record_id, d.z AS zone, zm.eic, zm.zone_name, zm.timezone, zm.zone IS NOT NULL AS known
FROM da_raw d LEFT JOIN (SELECT upper(regexp_replace(zone_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone, eic,
                                zone_name, timezone FROM zone_master) zm ON zm.zone = d.z
WHERE d.z IS NOT NULL
