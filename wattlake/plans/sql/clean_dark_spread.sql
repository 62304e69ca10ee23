, q AS (
  SELECT trade_date, commodity, hub, price FROM fuel_quotes WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_date, commodity, hub ORDER BY published_at DESC, quote_id DESC) = 1
), fd AS (
  SELECT trade_date, avg(price) FILTER (WHERE commodity = 'coal') AS coal,
         avg(price) FILTER (WHERE commodity = 'carbon') AS carbon
  FROM q GROUP BY trade_date
)
SELECT P."timestamp", P.zone, price_eur_mwh - coal / 0.38 - carbon * 0.340 AS spread
FROM P JOIN fd ON fd.trade_date = CAST(P."timestamp" AS DATE)
WHERE coal IS NOT NULL AND carbon IS NOT NULL
