SELECT zone, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month, count(*) AS hours,
       avg(price_eur_mwh) FILTER (WHERE hour("timestamp") >= 8 AND hour("timestamp") < 20) AS peak_price,
       avg(price_eur_mwh) FILTER (WHERE NOT (hour("timestamp") >= 8 AND hour("timestamp") < 20)) AS offpeak_price,
       avg(price_eur_mwh) FILTER (WHERE hour("timestamp") >= 8 AND hour("timestamp") < 20)
         - avg(price_eur_mwh) FILTER (WHERE NOT (hour("timestamp") >= 8 AND hour("timestamp") < 20))
         AS peak_offpeak_spread
FROM P GROUP BY ALL
