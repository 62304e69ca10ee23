SELECT zone,
  coalesce(gs, 0.0) AS total_solar_mwh, coalesce(gon, 0.0) AS wind_onshore_mwh,
  coalesce(goff, 0.0) AS wind_offshore_mwh, coalesce(gon, 0.0) + coalesce(goff, 0.0) AS total_wind_mwh,
  coalesce(lv, 0.0) AS total_volume_mwh
FROM (SELECT zone, sum(solar_mw) gs, sum(wind_onshore_mw) gon, sum(wind_offshore_mw) goff FROM G GROUP BY zone) g
FULL JOIN (SELECT zone, sum(load_mw) lv FROM L GROUP BY zone) l USING (zone)
