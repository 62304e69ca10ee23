SELECT "timestamp", zone, price_eur_mwh FROM P
