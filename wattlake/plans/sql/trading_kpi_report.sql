SELECT n.zone, n.neg_hours, n.total_hours, n.neg_frequency_pct, c.baseload_price_eur, c.solar_capture_price,
       c.solar_capture_factor, c.wind_onshore_capture_price, c.wind_onshore_capture_factor,
       c.wind_offshore_capture_price, c.wind_offshore_capture_factor, r.correlation
FROM (SELECT zone, count(*) FILTER (WHERE price_eur_mwh < 0) AS neg_hours, count(*) AS total_hours,
             round(100.0 * count(*) FILTER (WHERE price_eur_mwh < 0) / count(*), 2) AS neg_frequency_pct
      FROM M GROUP BY zone) n
JOIN (SELECT zone, round(avg(price_eur_mwh), 2) AS baseload_price_eur,
        CASE WHEN sum(solar_mw) > 0 THEN round(sum(solar_mw * price_eur_mwh) / sum(solar_mw), 2) ELSE 0.0 END
          AS solar_capture_price,
        CASE WHEN sum(solar_mw) > 0 AND avg(price_eur_mwh) <> 0
             THEN round(sum(solar_mw * price_eur_mwh) / sum(solar_mw) / avg(price_eur_mwh), 3) ELSE 0.0 END
          AS solar_capture_factor,
        CASE WHEN sum(wind_onshore_mw) > 0
             THEN round(sum(wind_onshore_mw * price_eur_mwh) / sum(wind_onshore_mw), 2) ELSE 0.0 END
          AS wind_onshore_capture_price,
        CASE WHEN sum(wind_onshore_mw) > 0 AND avg(price_eur_mwh) <> 0
             THEN round(sum(wind_onshore_mw * price_eur_mwh) / sum(wind_onshore_mw) / avg(price_eur_mwh), 3)
             ELSE 0.0 END AS wind_onshore_capture_factor,
        CASE WHEN sum(wind_offshore_mw) > 0
             THEN round(sum(wind_offshore_mw * price_eur_mwh) / sum(wind_offshore_mw), 2) ELSE 0.0 END
          AS wind_offshore_capture_price,
        CASE WHEN sum(wind_offshore_mw) > 0 AND avg(price_eur_mwh) <> 0
             THEN round(sum(wind_offshore_mw * price_eur_mwh) / sum(wind_offshore_mw) / avg(price_eur_mwh), 3)
             ELSE 0.0 END AS wind_offshore_capture_factor
      FROM M GROUP BY zone) c USING (zone)
JOIN (SELECT zone, CASE WHEN count(*) < 2 OR stddev_samp(residual_load_mw) = 0 OR stddev_samp(price_eur_mwh) = 0
                        THEN 0.0 ELSE round(corr(residual_load_mw, price_eur_mwh), 3) END AS correlation
      FROM M GROUP BY zone) r USING (zone)
