SELECT "timestamp", zone, vwap_eur_mwh, volume_mw, year, month FROM ID
