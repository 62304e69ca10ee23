, r AS (
  SELECT G.zone, L.load_mw - (G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw) AS residual_load_mw
  FROM G JOIN L USING ("timestamp", zone)
), c AS (
  SELECT zone, quantile_cont(residual_load_mw, [1.00, 0.95, 0.90, 0.85, 0.80, 0.75, 0.70, 0.65, 0.60, 0.55, 0.50, 0.45, 0.40, 0.35, 0.30, 0.25, 0.20, 0.15, 0.10, 0.05, 0.00]) AS curve FROM r GROUP BY zone
)
SELECT zone, CAST((i - 1) * 5 AS INTEGER) AS exceed_pct, curve[i] AS residual_load_mw
FROM c, generate_series(1, 21) t(i)
