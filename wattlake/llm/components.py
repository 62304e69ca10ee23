"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.settings import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in links (a, b); a component is named by its smallest id.

    Every id repeatedly passes the smallest id it is linked with on to its other neighbours, first to the
    larger ones, then to the smaller ones, until each component is a star around its smallest id.  The
    number of links never grows and each round is written to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
             .where("id <> to").distinct().checkpoint())
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select("to", "id")).toDF("id", "to")
        # larger neighbours move to the smallest id around
        larger = (both.join(both.groupBy("id").agg(F.min("to").alias("low")), "id").where("to > id")
                  .select(F.col("to").alias("id"), F.least("low", "id").alias("to")).distinct())
        # smaller neighbours and the id itself do too
        least = larger.groupBy("id").agg(F.min("to").alias("low"))
        edges = (larger.join(least, "id").select(F.col("to").alias("id"), F.col("low").alias("to"))
                 .union(least).where("id <> to").distinct().checkpoint())
    return edges.select("id", F.col("to").alias("component")).union(
        edges.select("to", "to").distinct())
