SELECT zone, e.total_solar_mwh, e.total_wind_mwh, e.total_volume_mwh, s.renewable_share_pct,
       b.base_price, b.peak_price, v.std_dev, v.price_spread, v.iqr
FROM (SELECT zone, coalesce(gs, 0.0) AS total_solar_mwh, coalesce(gw, 0.0) AS total_wind_mwh,
             coalesce(lv, 0.0) AS total_volume_mwh
      FROM (SELECT zone, sum(solar_mw) gs, sum(wind_onshore_mw) + sum(wind_offshore_mw) gw FROM G GROUP BY zone) g
      FULL JOIN (SELECT zone, sum(load_mw) lv FROM L GROUP BY zone) l USING (zone)) e
FULL JOIN (SELECT zone,
             CASE WHEN sum(solar_mw + wind_onshore_mw + wind_offshore_mw + gas_mw + hard_coal_mw + nuclear_mw) > 0
                  THEN 100.0 * sum(solar_mw + wind_onshore_mw + wind_offshore_mw)
                       / sum(solar_mw + wind_onshore_mw + wind_offshore_mw + gas_mw + hard_coal_mw + nuclear_mw)
                  ELSE 0.0 END AS renewable_share_pct FROM G GROUP BY zone) s USING (zone)
FULL JOIN (SELECT zone, avg(price_eur_mwh) AS base_price,
             coalesce(avg(price_eur_mwh) FILTER (WHERE hour("timestamp") >= 8 AND hour("timestamp") < 20), 0.0)
               AS peak_price FROM P GROUP BY zone) b USING (zone)
FULL JOIN (SELECT zone, stddev_samp(price_eur_mwh) AS std_dev,
             max(price_eur_mwh) - min(price_eur_mwh) AS price_spread,
             quantile_cont(price_eur_mwh, 0.75) - quantile_cont(price_eur_mwh, 0.25) AS iqr
           FROM P GROUP BY zone) v USING (zone)
