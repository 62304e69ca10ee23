SELECT "timestamp", zone, price_eur_mwh, solar_mw, wind_onshore_mw + wind_offshore_mw AS total_wind_mw, gas_mw,
       hard_coal_mw, nuclear_mw
FROM P JOIN G USING ("timestamp", zone)
