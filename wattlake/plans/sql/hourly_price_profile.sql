SELECT zone, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS hours, avg(price_eur_mwh) AS avg_price,
       min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price
FROM P GROUP BY ALL
