SELECT "timestamp", zone, price_eur_mwh FROM P WHERE zone = (SELECT min(zone) FROM P)
