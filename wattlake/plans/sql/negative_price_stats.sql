SELECT zone, count(*) FILTER (WHERE price_eur_mwh < 0) AS neg_hours, count(*) AS total_hours,
       round(100.0 * count(*) FILTER (WHERE price_eur_mwh < 0) / count(*), 2) AS neg_frequency_pct
FROM M GROUP BY zone
