SELECT k."timestamp", k.zone, P.price_eur_mwh AS day_ahead_price, ID.vwap_eur_mwh AS intraday_vwap,
       L.load_mw AS total_load, coalesce(G.solar_mw, 0.0) AS solar, coalesce(G.wind_onshore_mw, 0.0) AS wind_onshore,
       coalesce(G.wind_offshore_mw, 0.0) AS wind_offshore, coalesce(G.gas_mw, 0.0) AS gas,
       coalesce(G.hard_coal_mw, 0.0) AS coal
FROM (SELECT "timestamp", zone FROM P UNION SELECT "timestamp", zone FROM ID
      UNION SELECT "timestamp", zone FROM L UNION SELECT "timestamp", zone FROM G) k
LEFT JOIN P USING ("timestamp", zone) LEFT JOIN ID USING ("timestamp", zone)
LEFT JOIN L USING ("timestamp", zone) LEFT JOIN G USING ("timestamp", zone)
