SELECT zone, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month, count(*) AS hours,
       avg(price_eur_mwh) AS base_price, count(*) FILTER (WHERE price_eur_mwh < 0) AS neg_hours,
       CASE WHEN sum(solar_mw) > 0 THEN sum(solar_mw * price_eur_mwh) / sum(solar_mw) END AS solar_capture_price,
       avg(renewable_penetration_pct) AS avg_penetration_pct
FROM M GROUP BY ALL
