SELECT "timestamp", zone, lt AS local_time, CAST(date_diff('minute', "timestamp", lt) AS INTEGER) AS utc_offset_minutes
FROM (SELECT P."timestamp", P.zone, timezone(zm.timezone, P."timestamp" AT TIME ZONE 'UTC') AS lt
      FROM P LEFT JOIN (SELECT DISTINCT upper(regexp_replace(zone_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone,
                               timezone FROM zone_master) zm USING (zone))
