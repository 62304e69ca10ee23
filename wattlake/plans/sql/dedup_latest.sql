SELECT ts AS "timestamp", z AS zone, record_id, price_text FROM da_raw
WHERE ts IS NOT NULL AND z IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts, z ORDER BY ingested_at DESC, batch_id DESC, record_id DESC) = 1
