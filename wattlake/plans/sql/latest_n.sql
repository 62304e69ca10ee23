SELECT "timestamp", zone, load_mw, residual_load_mw, renewable_penetration_pct, load_mw_ramp_mw_h FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY "timestamp" DESC) AS rn FROM (
    SELECT "timestamp", zone, load_mw, load_mw - renewable_total_mw AS residual_load_mw,
           CASE WHEN load_mw > 0 THEN 100.0 * renewable_total_mw / load_mw ELSE 0.0 END AS renewable_penetration_pct,
           coalesce(load_mw - lag(load_mw) OVER (PARTITION BY zone ORDER BY "timestamp"), 0.0) AS load_mw_ramp_mw_h
    FROM (SELECT G."timestamp", G.zone, L.load_mw,
                 G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw AS renewable_total_mw
          FROM G JOIN L USING ("timestamp", zone))))
WHERE rn <= 3
ORDER BY zone, "timestamp"
