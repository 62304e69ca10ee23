SELECT zone, CASE WHEN count(*) < 2 OR stddev_samp(residual_load_mw) = 0 OR stddev_samp(price_eur_mwh) = 0
                  THEN 0.0 ELSE round(corr(residual_load_mw, price_eur_mwh), 3) END AS correlation
FROM M GROUP BY zone
