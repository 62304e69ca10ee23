SELECT zone, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month, count(*) AS hours,
  round(avg(price_eur_mwh), 2) AS baseload_price_eur,
  CASE WHEN sum(solar_mw) > 0 THEN round(sum(solar_mw * price_eur_mwh) / sum(solar_mw), 2) ELSE 0.0 END
    AS solar_capture_price,
  CASE WHEN sum(solar_mw) > 0 AND avg(price_eur_mwh) <> 0
       THEN round(sum(solar_mw * price_eur_mwh) / sum(solar_mw) / avg(price_eur_mwh), 3) ELSE 0.0 END
    AS solar_capture_factor,
  CASE WHEN sum(wind_onshore_mw) > 0 THEN round(sum(wind_onshore_mw * price_eur_mwh) / sum(wind_onshore_mw), 2)
       ELSE 0.0 END AS wind_onshore_capture_price,
  CASE WHEN sum(wind_onshore_mw) > 0 AND avg(price_eur_mwh) <> 0
       THEN round(sum(wind_onshore_mw * price_eur_mwh) / sum(wind_onshore_mw) / avg(price_eur_mwh), 3) ELSE 0.0 END
    AS wind_onshore_capture_factor,
  CASE WHEN sum(wind_offshore_mw) > 0 THEN round(sum(wind_offshore_mw * price_eur_mwh) / sum(wind_offshore_mw), 2)
       ELSE 0.0 END AS wind_offshore_capture_price,
  CASE WHEN sum(wind_offshore_mw) > 0 AND avg(price_eur_mwh) <> 0
       THEN round(sum(wind_offshore_mw * price_eur_mwh) / sum(wind_offshore_mw) / avg(price_eur_mwh), 3) ELSE 0.0 END
    AS wind_offshore_capture_factor
FROM M GROUP BY zone, year, month
