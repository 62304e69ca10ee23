SELECT 'day_ahead_prices' AS dataset, record_id, ts AS ts_utc FROM da_raw
UNION ALL SELECT 'intraday_prices', record_id, ts FROM id_raw
UNION ALL SELECT 'total_load', record_id, ts FROM ld_raw
UNION ALL SELECT 'generation', record_id, ts FROM gn_raw
