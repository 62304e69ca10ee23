SELECT "timestamp", zone, solar_mw, wind_onshore_mw, wind_offshore_mw, gas_mw, hard_coal_mw, nuclear_mw,
       year, month
FROM G
