SELECT batch_id, ts AS "timestamp", z AS zone, record_id, price_text FROM da_raw
WHERE ts IS NOT NULL AND z IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, ts, z ORDER BY record_id DESC) = 1
