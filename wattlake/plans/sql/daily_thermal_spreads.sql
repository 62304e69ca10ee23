, q AS (
  SELECT trade_date, commodity, hub, price FROM fuel_quotes WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_date, commodity, hub ORDER BY published_at DESC, quote_id DESC) = 1
), fd AS (
  SELECT trade_date, avg(price) FILTER (WHERE commodity = 'gas') AS gas,
         avg(price) FILTER (WHERE commodity = 'coal') AS coal, avg(price) FILTER (WHERE commodity = 'carbon') AS carbon
  FROM q GROUP BY trade_date
), s AS (
  SELECT P.zone, P."timestamp", CAST(P."timestamp" AS DATE) AS date,
         hour(P."timestamp") >= 8 AND hour(P."timestamp") < 20 AS peak,
         CASE WHEN gas IS NOT NULL AND carbon IS NOT NULL THEN price_eur_mwh - gas / 0.50 - carbon * 0.202 END AS sp,
         CASE WHEN coal IS NOT NULL AND carbon IS NOT NULL THEN price_eur_mwh - coal / 0.38 - carbon * 0.340 END AS dk
  FROM P JOIN fd ON fd.trade_date = CAST(P."timestamp" AS DATE)
)
SELECT zone, date, avg(sp) AS spark_base, avg(sp) FILTER (WHERE peak) AS spark_peak,
       avg(dk) AS dark_base, avg(dk) FILTER (WHERE peak) AS dark_peak
FROM s WHERE sp IS NOT NULL OR dk IS NOT NULL GROUP BY zone, date
