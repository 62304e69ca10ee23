SELECT a.zone AS zone_a, b.zone AS zone_b, strftime(a."timestamp", '%Y') AS year, strftime(a."timestamp", '%m') AS month,
       count(*) AS hours, count(*) FILTER (WHERE abs(a.price_eur_mwh - b.price_eur_mwh) <= 0.01) AS converged_hours,
       avg(abs(a.price_eur_mwh - b.price_eur_mwh)) AS avg_abs_spread,
       100.0 * count(*) FILTER (WHERE abs(a.price_eur_mwh - b.price_eur_mwh) <= 0.01) / count(*) AS converged_pct
FROM P a JOIN P b ON a."timestamp" = b."timestamp" AND a.zone < b.zone
GROUP BY ALL
