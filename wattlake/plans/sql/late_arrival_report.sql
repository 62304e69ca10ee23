, r AS (
  SELECT 'day_ahead_prices' AS dataset, z, ts, ingested_at FROM da_raw
  UNION ALL SELECT 'intraday_prices', z, ts, ingested_at FROM id_raw
  UNION ALL SELECT 'total_load', z, ts, ingested_at FROM ld_raw
  UNION ALL SELECT 'generation', z, ts, ingested_at FROM gn_raw
), lagged AS (
  SELECT dataset, z, (epoch_us(ingested_at) - epoch_us(ts AT TIME ZONE 'UTC')) / 3600000000.0 AS lag_hours
  FROM r WHERE ts IS NOT NULL AND z IN (SELECT zone FROM zones)
)
SELECT dataset, z AS zone, count(*) AS rows, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 48) AS late_rows
FROM lagged GROUP BY dataset, z
