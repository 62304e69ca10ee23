SELECT ts AS "timestamp", z AS zone, count(*) AS deliveries, count(DISTINCT price) AS distinct_prices,
       arg_min(price, (ingested_at, batch_id, record_id)) AS first_price,
       arg_max(price, (ingested_at, batch_id, record_id)) AS final_price
FROM da_val
WHERE ts IS NOT NULL AND coalesce(known, false) AND pstat = 'ok' AND price BETWEEN -500 AND 4000
GROUP BY ts, z HAVING count(DISTINCT price) >= 2
