SELECT zone, CAST(lt AS DATE) AS local_date, count(*) AS hours, avg(price_eur_mwh) AS base_price,
       avg(price_eur_mwh) FILTER (WHERE hour(lt) >= 8 AND hour(lt) < 20) AS peak_price
FROM (SELECT P.*, timezone(zm.timezone, P."timestamp" AT TIME ZONE 'UTC') AS lt
      FROM P JOIN (SELECT DISTINCT upper(regexp_replace(zone_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone, timezone
                   FROM zone_master) zm USING (zone))
GROUP BY ALL
