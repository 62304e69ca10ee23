SELECT G."timestamp", G.zone, G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw AS total_renewable_mw,
       L.load_mw - (G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw) AS residual_load_mw
FROM G JOIN L USING ("timestamp", zone)
