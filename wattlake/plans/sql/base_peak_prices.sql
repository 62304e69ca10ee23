SELECT zone, avg(price_eur_mwh) AS base_price,
  coalesce(avg(price_eur_mwh) FILTER (WHERE hour("timestamp") >= 8 AND hour("timestamp") < 20), 0.0) AS peak_price
FROM P GROUP BY zone
