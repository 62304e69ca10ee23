SELECT "timestamp", zone, load_mw,
       coalesce(load_mw - lag(load_mw) OVER (PARTITION BY zone ORDER BY "timestamp"), 0.0) AS load_mw_ramp_mw_h
FROM L
