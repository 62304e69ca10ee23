SELECT b.batch_id, b.dataset, b.zone_requested, b.window_start AT TIME ZONE 'UTC' AS window_start,
       b.window_end AT TIME ZONE 'UTC' AS window_end, b.status
FROM ingest_batches b
WHERE coalesce(b.status, '') <> 'succeeded'
  AND NOT EXISTS (SELECT 1 FROM ingest_batches s
                  WHERE s.status = 'succeeded' AND s.dataset = b.dataset AND s.zone_requested = b.zone_requested
                    AND s.window_start <= b.window_start AND s.window_end >= b.window_end)
