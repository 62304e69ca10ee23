SELECT a.zone AS zone_a, b.zone AS zone_b, count(*) AS hours,
       CASE WHEN count(*) < 2 OR stddev_samp(a.price_eur_mwh) = 0 OR stddev_samp(b.price_eur_mwh) = 0 THEN 0.0
            ELSE round(corr(a.price_eur_mwh, b.price_eur_mwh), 3) END AS correlation
FROM P a JOIN P b ON a."timestamp" = b."timestamp" AND a.zone < b.zone
GROUP BY a.zone, b.zone
