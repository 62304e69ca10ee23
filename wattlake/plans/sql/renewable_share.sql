SELECT zone,
  CASE WHEN sum(solar_mw + wind_onshore_mw + wind_offshore_mw + gas_mw + hard_coal_mw + nuclear_mw) > 0
       THEN 100.0 * sum(solar_mw + wind_onshore_mw + wind_offshore_mw)
            / sum(solar_mw + wind_onshore_mw + wind_offshore_mw + gas_mw + hard_coal_mw + nuclear_mw)
       ELSE 0.0 END AS renewable_share_pct
FROM G GROUP BY zone
