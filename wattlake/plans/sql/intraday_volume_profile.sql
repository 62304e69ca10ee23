, h AS (
  SELECT zone, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS hours, sum(volume_mw) AS volume_mwh,
         sum(volume_mw * vwap_eur_mwh) AS turnover
  FROM ID GROUP BY ALL
)
SELECT zone, hour, hours, volume_mwh,
       CASE WHEN sum(volume_mwh) OVER (PARTITION BY zone) > 0
            THEN 100.0 * volume_mwh / sum(volume_mwh) OVER (PARTITION BY zone) END AS volume_share_pct,
       CASE WHEN volume_mwh > 0 THEN turnover / volume_mwh END AS volume_weighted_vwap
FROM h
