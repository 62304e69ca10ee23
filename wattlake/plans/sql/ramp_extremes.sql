, r AS (
  SELECT zone, "timestamp", load_mw - lag(load_mw) OVER (PARTITION BY zone ORDER BY "timestamp") AS ramp
  FROM L
)
SELECT zone, strftime("timestamp", '%Y') AS year, strftime("timestamp", '%m') AS month,
       max(ramp) AS max_ramp_up_mw, arg_max("timestamp", (ramp, "timestamp")) AS max_ramp_up_at,
       min(ramp) AS max_ramp_down_mw, arg_min("timestamp", (ramp, "timestamp")) AS max_ramp_down_at
FROM r WHERE ramp IS NOT NULL GROUP BY ALL
