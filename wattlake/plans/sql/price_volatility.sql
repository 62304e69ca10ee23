SELECT zone, stddev_samp(price_eur_mwh) AS std_dev, max(price_eur_mwh) - min(price_eur_mwh) AS price_spread,
  quantile_cont(price_eur_mwh, 0.75) - quantile_cont(price_eur_mwh, 0.25) AS iqr
FROM P GROUP BY zone
