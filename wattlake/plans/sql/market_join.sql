SELECT "timestamp", zone, price_eur_mwh, solar_mw, wind_onshore_mw, wind_offshore_mw, gas_mw, hard_coal_mw,
       nuclear_mw, load_mw, renewable_total_mw, residual_load_mw, renewable_penetration_pct
FROM M
