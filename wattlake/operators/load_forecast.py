"""How well the day-ahead load forecast met the actual load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.operators.dedup import delivery_order
from wattlake.operators.ingest import add_partition_columns, normalized

FORECAST_SERIES = "Day-ahead Total Load Forecast"


def load_forecast_accuracy(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Bias and errors of the forecast per zone and month, over hours with both series.

    Each series keeps the latest delivery of an hour.  Rows with an unreadable
    time, an unknown zone or a missing or negative load do not count."""
    series = {"forecast": FORECAST_SERIES, "actual": S.ACTUAL_LOAD_SERIES}
    rows = (normalized(feed.where(F.col("series").isin(*series.values())), zones)
            .where(F.col("timestamp").isNotNull() & F.col("zone_known") & (F.col("load_mw") >= 0) & ~F.isnan("load_mw")))
    hours = rows.groupBy("timestamp", "zone").agg(
        *[F.max_by("load_mw", F.when(F.col("series") == text, delivery_order())).alias(name)
          for name, text in series.items()]).dropna()
    error = F.col("forecast") - F.col("actual")
    return add_partition_columns(hours).groupBy("zone", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(error).alias("bias_mw"), F.avg(F.abs(error)).alias("mae_mw"),
        F.sqrt(F.avg(error * error)).alias("rmse_mw"),
        (100 * F.avg(F.when(F.col("actual") > 0, F.abs(error) / F.col("actual")))).alias("mape_pct"))
