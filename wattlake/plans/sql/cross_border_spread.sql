, pair AS (SELECT min(zone) AS za, max(zone) AS zb FROM (SELECT DISTINCT zone FROM P ORDER BY zone LIMIT 2))
SELECT a."timestamp", a.price_eur_mwh AS price_a, b.price_eur_mwh AS price_b,
       a.price_eur_mwh - b.price_eur_mwh AS spread_eur_mwh
FROM P a JOIN P b ON a."timestamp" = b."timestamp", pair
WHERE a.zone = pair.za AND b.zone = pair.zb
