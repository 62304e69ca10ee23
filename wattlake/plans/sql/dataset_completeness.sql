SELECT dataset, zone, CAST("timestamp" AS DATE) AS date, count(*) AS rows,
       count(DISTINCT date_trunc('hour', "timestamp")) AS hours_covered,
       100.0 * count(DISTINCT date_trunc('hour', "timestamp")) / 24 AS completeness_pct
FROM (SELECT 'day_ahead_prices' AS dataset, zone, "timestamp" FROM P
      UNION ALL SELECT 'intraday_prices', zone, "timestamp" FROM ID
      UNION ALL SELECT 'total_load', zone, "timestamp" FROM L
      UNION ALL SELECT 'generation', zone, "timestamp" FROM G)
GROUP BY ALL
