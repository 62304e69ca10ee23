SELECT "timestamp", zone, load_mw, year, month FROM L
