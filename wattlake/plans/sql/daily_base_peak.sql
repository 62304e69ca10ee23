SELECT zone, CAST("timestamp" AS DATE) AS date, avg(price_eur_mwh) AS base_price,
  avg(price_eur_mwh) FILTER (WHERE hour("timestamp") >= 8 AND hour("timestamp") < 20) AS peak_price
FROM P GROUP BY zone, CAST("timestamp" AS DATE)
