SELECT g.z AS zone, f.col AS fuel, min(g.psr_type) AS source_psr_type
FROM gn_raw g JOIN fuel_words f ON contains(lower(g.psr_type), f.word)
WHERE g.z IN (SELECT zone FROM zones) AND g.measure = 'Actual Aggregated'
GROUP BY ALL
