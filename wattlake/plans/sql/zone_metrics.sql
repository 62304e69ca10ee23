SELECT "timestamp", zone, solar_mw, wind_onshore_mw, wind_offshore_mw, gas_mw, hard_coal_mw, nuclear_mw, load_mw,
       renewable_total_mw, load_mw - renewable_total_mw AS residual_load_mw,
       CASE WHEN load_mw > 0 THEN 100.0 * renewable_total_mw / load_mw ELSE 0.0 END AS renewable_penetration_pct,
       coalesce(load_mw - lag(load_mw) OVER (PARTITION BY zone ORDER BY "timestamp"), 0.0) AS load_mw_ramp_mw_h
FROM (SELECT G.*, L.load_mw, G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw AS renewable_total_mw
      FROM G JOIN L USING ("timestamp", zone))
