"""DataFrame -> DataFrame operators: cleaning, dedup, joins, KPIs, series."""
