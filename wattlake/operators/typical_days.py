"""Typical days: a few days that stand for all others in planning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.settings import checkpoint_dir

#: Starts that are tried until every type has days.
STARTS = 10


def day_profiles(residual: DataFrame) -> DataFrame:
    """(zone, date, profile): the shape of each full day, 24 hourly means less their mean, in standard deviations.

    Days with missing hours or equal values have no shape and are left out."""
    hourly = (residual.groupBy("zone", F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.avg("residual_load_mw").alias("mw")))
    days = hourly.groupBy("zone", F.to_date("hour").alias("date")).agg(
        F.array_sort(F.collect_list(F.struct("hour", "mw"))).alias("curve"), F.avg("mw").alias("mean"),
        F.stddev_pop("mw").alias("spread"), F.min("mw").alias("least"), F.max("mw").alias("most"))
    full = days.where((F.size("curve") == 24) & (F.col("least") < F.col("most")) & (F.col("spread") > 0))
    # rounded, so that days of equal shape but other size are equal
    return full.select("zone", "date", F.transform("curve.mw", lambda mw: F.round((mw - F.col("mean")) / F.col("spread"), 9)).alias("profile"))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d))


def typical_days(residual: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Group the days of all zones into k types by the shape of their residual load.

    Returns zone, date, day_type (from 1), the distance to the mean profile of the type, and `typical`, true for the
    day of each type nearest to that mean.  With k or fewer distinct profiles, each is a type of its own."""
    checkpoint_dir(residual.sparkSession)
    days = day_profiles(residual).checkpoint()
    distinct = days.select("profile").distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        types = days.sparkSession.createDataFrame(
            [(row.profile, number + 1) for number, row in enumerate(sorted(distinct))], "profile array<double>, day_type int")
        typed = days.join(F.broadcast(types), "profile")
    else:
        typed = _clustered(days, k, seed)
    typed = typed.checkpoint()
    # k rows of 24 numbers
    means = (typed.select("day_type", F.posexplode("profile").alias("hour", "value")).groupBy("day_type", "hour")
             .agg(F.avg("value").alias("value")).groupBy("day_type")
             .agg(F.array_sort(F.collect_list(F.struct("hour", "value"))).alias("mean")).select("day_type", F.col("mean.value").alias("mean")))
    measured = typed.join(F.broadcast(means), "day_type").withColumn("distance", _distance(F.col("profile"), F.col("mean")))
    nearest = measured.groupBy("day_type").agg(F.min(F.struct("distance", "zone", "date")).alias("nearest"))
    return measured.join(F.broadcast(nearest), "day_type").select(
        "zone", "date", "day_type", "distance",
        ((F.col("zone") == F.col("nearest.zone")) & (F.col("date") == F.col("nearest.date"))).alias("typical"))


def _clustered(days: DataFrame, k: int, seed: int) -> DataFrame:
    """Days with the nearest of k means; another start is tried while a type stays empty."""
    points = days.withColumn("features", array_to_vector("profile")).checkpoint()
    for start in range(STARTS):
        model = KMeans(k=k, seed=seed + start, maxIter=300, tol=1e-9).fit(points)
        typed = model.transform(points).select("zone", "date", "profile", (F.col("prediction") + 1).alias("day_type"))
        if typed.select("day_type").distinct().count() == k:
            return typed
    raise RuntimeError(f"no {k} types of days found in {STARTS} starts")
