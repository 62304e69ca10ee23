SELECT "timestamp", zone, price_eur_mwh, year, month FROM P
WHERE zone = (SELECT min(zone) FROM P)
ORDER BY "timestamp"
