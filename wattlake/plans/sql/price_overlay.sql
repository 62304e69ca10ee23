SELECT "timestamp", zone, 'day_ahead' AS series, price_eur_mwh AS price FROM P
UNION ALL
SELECT "timestamp", zone, 'intraday' AS series, vwap_eur_mwh AS price FROM ID
