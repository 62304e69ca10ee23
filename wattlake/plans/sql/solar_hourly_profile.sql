, gl AS (
  SELECT G.*, CAST(hour(timezone(zm.timezone, G."timestamp" AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour,
         solar_mw + wind_onshore_mw + wind_offshore_mw + gas_mw + hard_coal_mw + nuclear_mw AS total_mw
  FROM G JOIN (SELECT DISTINCT upper(regexp_replace(zone_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone, timezone
               FROM zone_master) zm USING (zone)
)
SELECT zone, local_hour, count(*) AS hours, avg(solar_mw) AS avg_solar_mw,
       avg(CASE WHEN total_mw > 0 THEN 100.0 * solar_mw / total_mw ELSE 0.0 END) AS avg_solar_share_pct
FROM gl GROUP BY ALL
