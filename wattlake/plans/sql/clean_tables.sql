-- Clean market tables over the raw landing feeds, for DuckDB.
-- P = day-ahead prices, ID = intraday, L = total load, G = wide generation,
-- M = P joined with G and L plus per-hour fundamentals.  Timestamps are
-- naive UTC; NaN readings (any sign) count as missing.  Survivor of repeated deliveries: latest ingested_at, then
-- higher batch_id, then higher record_id.
WITH
zones AS (
  SELECT DISTINCT upper(regexp_replace(zone_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone
  FROM zone_master
),
da_raw AS (
  SELECT d.*,
    CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                    AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
    upper(regexp_replace(bidding_zone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS z,
    regexp_replace(price_text, '^\s+|\s+$', '', 'g') AS pt
  FROM dayahead_feed d
),
da_chk AS (
  SELECT *,
    CASE WHEN price_text IS NULL OR lower(pt) IN ('nan', 'null', 'none', '') THEN 'missing'
         WHEN regexp_matches(pt, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN 'ok' ELSE 'bad' END AS pstat,
    z IN (SELECT zone FROM zones) AS known
  FROM da_raw
),
da_val AS (
  SELECT *, CASE WHEN pstat = 'ok' THEN CAST(pt AS DOUBLE) END AS price FROM da_chk
),
P AS (
  SELECT ts AS "timestamp", z AS zone, price AS price_eur_mwh,
         strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month
  FROM da_val
  WHERE ts IS NOT NULL AND coalesce(known, false) AND pstat = 'ok' AND price BETWEEN -500 AND 4000
  QUALIFY row_number() OVER (PARTITION BY ts, z ORDER BY ingested_at DESC, batch_id DESC, record_id DESC) = 1
),
id_raw AS (
  SELECT d.*,
    CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                    AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
    upper(regexp_replace(bidding_zone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS z,
    regexp_replace(vwap_text, '^\s+|\s+$', '', 'g') AS vt,
    regexp_replace(volume_text, '^\s+|\s+$', '', 'g') AS ot
  FROM intraday_feed d
),
id_chk AS (
  SELECT *,
    CASE WHEN vwap_text IS NULL OR lower(vt) IN ('nan', 'null', 'none', '') THEN 'missing'
         WHEN regexp_matches(vt, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN 'ok' ELSE 'bad' END AS vstat,
    CASE WHEN volume_text IS NULL OR lower(ot) IN ('nan', 'null', 'none', '') THEN 'missing'
         WHEN regexp_matches(ot, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN 'ok' ELSE 'bad' END AS ostat,
    z IN (SELECT zone FROM zones) AS known
  FROM id_raw
),
id_val AS (
  SELECT *, CASE WHEN vstat = 'ok' THEN CAST(vt AS DOUBLE) END AS vwap,
         CASE WHEN ostat = 'ok' THEN CAST(ot AS DOUBLE) WHEN ostat = 'missing' THEN 0.0 END AS vol
  FROM id_chk
),
ID AS (
  SELECT ts AS "timestamp", z AS zone, vwap AS vwap_eur_mwh, vol AS volume_mw,
         strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month
  FROM id_val
  WHERE ts IS NOT NULL AND coalesce(known, false) AND vstat = 'ok' AND vwap BETWEEN -500 AND 4000
    AND ostat <> 'bad' AND vol >= 0
  QUALIFY row_number() OVER (PARTITION BY ts, z ORDER BY ingested_at DESC, batch_id DESC, record_id DESC) = 1
),
ld_raw AS (
  SELECT d.*,
    CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                    AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
    upper(regexp_replace(bidding_zone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS z,
    CASE WHEN CAST(load_mw AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE load_mw END AS lmw
  FROM load_feed d
),
ld_actual AS (SELECT DISTINCT z FROM ld_raw WHERE series = 'Actual Load' AND z IS NOT NULL),
ld_used AS (
  SELECT r.*, r.z IN (SELECT zone FROM zones) AS known FROM ld_raw r
  WHERE lmw IS NOT NULL
    AND CASE WHEN r.z IN (SELECT z FROM ld_actual) THEN coalesce(r.series = 'Actual Load', false)
             ELSE r.series IS NULL END
),
L AS (
  SELECT ts AS "timestamp", z AS zone, lmw AS load_mw,
         strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month
  FROM ld_used
  WHERE ts IS NOT NULL AND coalesce(known, false) AND lmw >= 0
  QUALIFY row_number() OVER (PARTITION BY ts, z ORDER BY ingested_at DESC, batch_id DESC, record_id DESC) = 1
),
gn_raw AS (
  SELECT d.*,
    CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                    AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
    upper(regexp_replace(bidding_zone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS z,
    CASE WHEN CAST(mw AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE mw END AS gmw
  FROM generation_feed d
),
gn_long AS (
  SELECT ts, z, psr_type, gmw FROM gn_raw
  WHERE ts IS NOT NULL AND z IN (SELECT zone FROM zones) AND measure = 'Actual Aggregated'
  QUALIFY row_number() OVER (PARTITION BY ts, z, psr_type, measure
                             ORDER BY ingested_at DESC, batch_id DESC, record_id DESC) = 1
),
fuel_words(col, word) AS (
  VALUES ('solar_mw', 'solar'), ('wind_onshore_mw', 'wind onshore'), ('wind_offshore_mw', 'wind offshore'),
         ('gas_mw', 'gas'), ('hard_coal_mw', 'coal'), ('nuclear_mw', 'nuclear')
),
gn_pick AS (
  SELECT g.ts, g.z, f.col, g.gmw FROM gn_long g JOIN fuel_words f ON contains(lower(g.psr_type), f.word)
  QUALIFY row_number() OVER (PARTITION BY g.ts, g.z, f.col ORDER BY g.psr_type) = 1
),
gn_wide AS (
  SELECT k.ts, k.z,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'solar_mw'), 0.0) AS solar_mw,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'wind_onshore_mw'), 0.0) AS wind_onshore_mw,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'wind_offshore_mw'), 0.0) AS wind_offshore_mw,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'gas_mw'), 0.0) AS gas_mw,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'hard_coal_mw'), 0.0) AS hard_coal_mw,
    coalesce(max(p.gmw) FILTER (WHERE p.col = 'nuclear_mw'), 0.0) AS nuclear_mw
  FROM (SELECT DISTINCT ts, z FROM gn_long) k LEFT JOIN gn_pick p ON p.ts = k.ts AND p.z = k.z
  GROUP BY k.ts, k.z
),
G AS (
  SELECT ts AS "timestamp", z AS zone, solar_mw, wind_onshore_mw, wind_offshore_mw, gas_mw, hard_coal_mw,
         nuclear_mw, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month
  FROM gn_wide
  WHERE least(solar_mw, wind_onshore_mw, wind_offshore_mw, gas_mw, hard_coal_mw, nuclear_mw) >= 0
),
M AS (
  SELECT P."timestamp", P.zone, P.price_eur_mwh, G.solar_mw, G.wind_onshore_mw, G.wind_offshore_mw, G.gas_mw,
         G.hard_coal_mw, G.nuclear_mw, L.load_mw,
         G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw AS renewable_total_mw,
         L.load_mw - (G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw) AS residual_load_mw,
         CASE WHEN L.load_mw > 0
              THEN 100.0 * (G.solar_mw + G.wind_onshore_mw + G.wind_offshore_mw) / L.load_mw ELSE 0.0 END
           AS renewable_penetration_pct
  FROM P JOIN G USING ("timestamp", zone) JOIN L USING ("timestamp", zone)
)
