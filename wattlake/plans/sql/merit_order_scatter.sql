SELECT "timestamp", zone, residual_load_mw, price_eur_mwh, renewable_penetration_pct FROM M
