SELECT p.zone, p.avg_day_ahead, p.min_day_ahead, p.max_day_ahead, i.avg_intraday
FROM (SELECT zone, avg(price_eur_mwh) avg_day_ahead, min(price_eur_mwh) min_day_ahead,
             max(price_eur_mwh) max_day_ahead FROM P GROUP BY zone) p
LEFT JOIN (SELECT zone, avg(vwap_eur_mwh) avg_intraday FROM ID GROUP BY zone) i USING (zone)
