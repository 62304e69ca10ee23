"""wattlake: Spark-native analytics for wholesale electricity-market time series.

Raw landing feeds (day-ahead prices, intraday VWAP, total load, generation by
production type) are normalised and validated with Catalyst expressions, split
into clean rows and a quarantine, deduplicated latest-delivery-wins and stored
as a ``zone/year/month`` partitioned Parquet lake.  On top of the clean tables
the library computes market fundamentals, price statistics, spreads and
trading KPIs for every bidding zone in one distributed pass.
"""

__version__ = "0.1.0"
