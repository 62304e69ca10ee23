SELECT "timestamp", zone, price_eur_mwh, year, month FROM P
