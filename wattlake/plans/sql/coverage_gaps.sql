SELECT s.zone, h AS missing_hour
FROM (SELECT zone, min("timestamp") f, max("timestamp") l FROM P GROUP BY zone
      HAVING bool_and(date_trunc('hour', "timestamp") = "timestamp")) s,
     LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 HOUR)) AS h) g
WHERE NOT EXISTS (SELECT 1 FROM P WHERE P.zone = s.zone AND P."timestamp" = g.h)
