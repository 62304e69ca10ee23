SELECT zone, count(*) AS hours, avg(vwap_eur_mwh - price_eur_mwh) AS avg_premium,
       max(abs(vwap_eur_mwh - price_eur_mwh)) AS max_abs_premium
FROM P JOIN ID USING ("timestamp", zone) GROUP BY zone
