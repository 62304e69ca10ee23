SELECT "timestamp", zone, series, value FROM (
  SELECT G."timestamp", G.zone, L.load_mw,
         L.load_mw - (G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw) AS residual_load_mw
  FROM G JOIN L USING ("timestamp", zone))
UNPIVOT (value FOR series IN (load_mw, residual_load_mw))
