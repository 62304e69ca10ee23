, hz AS (SELECT zone FROM P GROUP BY zone HAVING bool_and(date_trunc('hour', "timestamp") = "timestamp")),
neg AS (
  SELECT zone, "timestamp", price_eur_mwh,
         "timestamp" - to_hours(row_number() OVER (PARTITION BY zone ORDER BY "timestamp")) AS island
  FROM P WHERE price_eur_mwh < 0 AND zone IN (SELECT zone FROM hz)
)
SELECT zone, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS hours,
       min(price_eur_mwh) AS min_price, avg(price_eur_mwh) AS avg_price
FROM neg GROUP BY zone, island
