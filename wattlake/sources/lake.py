"""The partitioned Parquet lake: ``<root>/<dataset>/zone=/year=/month=``.

* ``write_table``   full rebuild of a table (overwrite).
* ``append_table``  add rows (scheduled window runs).
* ``upsert_table``  merge rows into the touched ``zone/year/month`` partitions
  only: list them first, read just those folders, merge latest-wins, then
  replace them with dynamic partition overwrite.
* ``read_table`` / ``scan_zone``  typed reads; the zone predicate prunes
  partitions, time predicates are pushed to the Parquet row groups.

Rejected raw rows are kept beside the tables in
``<root>/_quarantine/dataset=/delivered=``, by month of delivery, so a run
rewrites the months it received and not the whole history.

Writes go through a ``rebalance`` hint on the partition columns: adaptive
execution packs small partitions into one file each and splits oversized
(skewed) partitions across several tasks.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake import schemas as S
from wattlake.functions.parsing import normalize_zone
from wattlake.operators.dedup import latest_per_key
from wattlake.settings import join_path, utc_instant

QUARANTINE_STORED = T.StructType([*S.QUARANTINE_SCHEMA.fields, T.StructField("delivered", T.StringType(), True)])


def table_path(root: str, dataset: str) -> str:
    return join_path(root, dataset)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        p, fs = _hadoop_path(spark, path)
    except Exception:
        # no JVM gateway (remote session): probe by listing the files
        try:
            spark.read.format("binaryFile").load(path).limit(1).select("path").collect()
            return True
        except Exception:
            return False
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging); nothing else.
    Without a JVM gateway (remote session) the staging folder is left."""
    try:
        p, fs = _hadoop_path(spark, path)
    except Exception:
        return
    if fs.exists(p):
        fs.delete(p, True)


def empty_table(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.createDataFrame([], S.LAKE_SCHEMAS[dataset])


def touched_partitions(rows: DataFrame) -> list[Row]:
    """The distinct ``zone, year, month`` of ``rows``: one small row for each partition."""
    return rows.select(*S.PARTITION_COLUMNS).distinct().collect()


def in_partitions(partitions: Sequence[Row]) -> Column:
    """True for rows of the listed partitions.  The condition holds literals and
    partition columns only, so a scan of a lake table opens just those folders.

    Each zone has all of its months in one text: a condition of a literal for each
    partition takes seconds to plan, for every read, once there are thousands."""
    months_of = defaultdict(list)
    for zone, year, month in partitions:
        if zone is not None:
            months_of[zone].append(f"{year}/{month}")
    if not months_of:
        return F.lit(False)
    listed = F.create_map(*[F.lit(text) for zone, months in months_of.items() for text in (zone, f",{','.join(months)},")])
    month = F.concat(F.lit(","), "year", F.lit("/"), "month", F.lit(","))
    return F.coalesce(F.contains(F.try_element_at(listed, F.col("zone")), month), F.lit(False))


def read_table(spark: SparkSession, root: str, dataset: str,
               partitions: Sequence[Row] | None = None) -> DataFrame:
    """Stored rows of a dataset (typed; partition columns stay text), of the
    listed ``partitions`` only if given.

    Rows without a timestamp are markers of emptied partitions (see
    ``replace_partitions``) and are skipped; the predicate is pushed to the
    Parquet reader."""
    path = table_path(root, dataset)
    if not path_exists(spark, path):
        return empty_table(spark, dataset)
    rows = spark.read.schema(S.LAKE_SCHEMAS[dataset]).option("basePath", path).parquet(path)
    if partitions is not None:
        rows = rows.where(in_partitions(partitions))
    return rows.where(F.col("timestamp").isNotNull())


def _writer(df: DataFrame):
    return df.hint("rebalance", *S.PARTITION_COLUMNS).write.partitionBy(*S.PARTITION_COLUMNS)


def write_table(df: DataFrame, root: str, dataset: str) -> str:
    """Replace the whole table with ``df`` (stored column order), whatever
    overwrite mode the session has set."""
    path = table_path(root, dataset)
    (_writer(df.select(*S.stored_columns(dataset))).mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", "snappy").parquet(path))
    return path


def append_table(df: DataFrame, root: str, dataset: str) -> str:
    """Add ``df`` to the table; an empty ``df`` writes nothing."""
    path = table_path(root, dataset)
    _writer(df.select(*S.stored_columns(dataset))).mode("append").option(
        "compression", "snappy").parquet(path)
    return path


def upsert_table(spark: SparkSession, df: DataFrame, root: str, dataset: str,
                 keys: Sequence[str] = ("timestamp", "zone"),
                 prefer_new: bool = True, staging_root: str | None = None) -> list[Row]:
    """Merge ``df`` into the stored table; only touched partitions are rewritten.

    Per key the survivor is the incoming row when ``prefer_new`` (then the
    latest delivery among incoming rows), otherwise the latest delivery over
    stored and incoming rows together.  Incoming rows are staged once (so
    their plan runs once and its lineage is cut).  One shuffle by partition
    serves the merge and the write; a dynamic overwrite replaces partitions only
    after all of its tasks have ended, so the same job may read them.  Re-running
    with the same input leaves the table unchanged.  Returns the touched partitions.
    """
    path = table_path(root, dataset)
    cols = S.stored_columns(dataset)
    schema = S.LAKE_SCHEMAS[dataset]
    stage = join_path(staging_root or join_path(root, "_staging"), f"{dataset}-{uuid.uuid4().hex}")
    df.select(*cols).write.mode("overwrite").parquet(join_path(stage, "incoming"))
    incoming = spark.read.schema(schema).parquet(join_path(stage, "incoming"))
    touched = touched_partitions(incoming)
    stored = read_table(spark, root, dataset, touched)
    order: Column = F.struct(*([F.col("_incoming")] if prefer_new else []),
                             F.col("ingested_at"), F.col("batch_id"), F.col("record_id"))
    # year and month follow from the timestamp
    keys = [*S.PARTITION_COLUMNS, *[k for k in keys if k not in S.PARTITION_COLUMNS]]
    payload = [c for c in cols if c not in keys]
    merged = (stored.withColumn("_incoming", F.lit(0))
              .unionByName(incoming.withColumn("_incoming", F.lit(1)))
              .repartition(*S.PARTITION_COLUMNS)
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order).alias("_w"))
              .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])
              .select(*cols))
    if touched:
        (merged.write.partitionBy(*S.PARTITION_COLUMNS).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").parquet(path))
    remove_own_folder(spark, stage)
    return touched


def scan_zone(spark: SparkSession, root: str, dataset: str, zone: str) -> DataFrame:
    """One zone's stored rows in time order; empty typed result if none."""
    wanted = normalize_zone(F.lit(zone))
    rows = read_table(spark, root, dataset).where(F.col("zone") == wanted)
    return rows.select(*S.public_columns(dataset)).orderBy("timestamp")


def _quarantine_path(root: str, dataset: str | None = None) -> str:
    path = join_path(root, "_quarantine")
    return path if dataset is None else join_path(path, f"dataset={dataset}")


def _with_delivery_month(rejected: DataFrame) -> DataFrame:
    month = F.coalesce(F.date_format("ingested_at", "yyyy-MM"), F.lit("unknown"))
    return rejected.select("record_id", "batch_id", "reasons", month.alias("delivered"))


def write_quarantine(rejected: DataFrame, root: str, dataset: str) -> str:
    """Replace everything quarantined for ``dataset``; no rejects leave it empty.

    ``rejected`` holds ``record_id, batch_id, reasons, ingested_at``."""
    path = _quarantine_path(root, dataset)
    (_with_delivery_month(rejected).hint("rebalance", "delivered").write.partitionBy("delivered")
     .mode("overwrite").option("partitionOverwriteMode", "static").parquet(path))
    return path


def _stored_quarantine(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    path = _quarantine_path(root, dataset)
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_STORED)
    return spark.read.schema(QUARANTINE_STORED).option("basePath", _quarantine_path(root)).parquet(path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of every dataset."""
    return _stored_quarantine(spark, root).select(*[f.name for f in S.QUARANTINE_SCHEMA.fields])


def _year_month(value) -> Column:
    return F.date_format(F.lit(value).cast("timestamp"), "yyyyMM")


def read_range(spark: SparkSession, root: str, dataset: str, zone: str, start, end,
               closed: str = "left") -> DataFrame:
    """A zone's stored rows with ``start <= timestamp < end`` (``closed='left'``)
    or ``<= end`` (``closed='both'``), in time order.

    Beside the time predicate (pushed to Parquet row groups) the bounds are
    turned into a ``year||month`` predicate, so whole partitions outside the
    range are never listed or opened."""
    rows = read_table(spark, root, dataset).where(F.col("zone") == normalize_zone(F.lit(zone)))
    ym = F.concat(F.col("year"), F.col("month"))
    ts = F.col("timestamp")
    start, end = (b if b is None else utc_instant(b) for b in (start, end))
    if start is not None:
        rows = rows.where((ym >= _year_month(start)) & (ts >= F.lit(start).cast("timestamp")))
    if end is not None:
        e = F.lit(end).cast("timestamp")
        rows = rows.where((ym <= _year_month(end)) & ((ts <= e) if closed == "both" else (ts < e)))
    return rows.select(*S.public_columns(dataset)).orderBy("timestamp")


def upsert_quarantine(spark: SparkSession, rejected: DataFrame, root: str, dataset: str,
                      staging_root: str | None = None) -> str:
    """Merge rejected rows into the quarantine of ``dataset``, one row per record_id.

    Only the delivery months present in ``rejected`` are read and rewritten; a
    repeated run adds nothing.  ``rejected`` is evaluated once."""
    path = _quarantine_path(root, dataset)
    stage = join_path(staging_root or join_path(root, "_staging"), f"quarantine-{uuid.uuid4().hex}")
    _with_delivery_month(rejected).write.parquet(join_path(stage, "incoming"))
    stored = _stored_quarantine(spark, root, dataset)
    layout = stored.drop("dataset").schema
    incoming = spark.read.schema(layout).parquet(join_path(stage, "incoming"))
    months = [r[0] for r in incoming.select("delivered").distinct().collect()]
    if months:
        merged = (stored.where(F.col("delivered").isin(months)).drop("dataset")
                  .unionByName(incoming).groupBy("delivered", "record_id")
                  .agg(F.max_by(F.struct("batch_id", "reasons"), F.col("batch_id")).alias("_q"))
                  .select("record_id", "_q.batch_id", "_q.reasons", "delivered"))
        merged.write.parquet(join_path(stage, "merged"))
        (spark.read.schema(layout).parquet(join_path(stage, "merged")).hint("rebalance", "delivered")
         .write.partitionBy("delivered").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
    remove_own_folder(spark, stage)
    return path


def replace_partitions(spark: SparkSession, df: DataFrame, root: str, dataset: str,
                       partitions: Sequence[Row], staging_root: str | None = None) -> str:
    """Replace the listed partitions with the rows of ``df`` (staged first).

    A partition that ends up with no rows gets a single marker row without a
    timestamp, because a dynamic partition overwrite only replaces partitions it
    writes to.  Readers skip the marker, so the partition reads as empty."""
    path = table_path(root, dataset)
    schema = S.LAKE_SCHEMAS[dataset]
    staging = join_path(staging_root or join_path(root, "_staging"), f"{dataset}-{uuid.uuid4().hex}")
    df.select(*S.stored_columns(dataset)).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    emptied = set(partitions) - set(touched_partitions(staged))
    if emptied:
        markers = spark.createDataFrame(sorted(emptied), T.StructType(S.PARTITION_FIELDS))
        staged = staged.unionByName(markers, allowMissingColumns=True)
    (_writer(staged).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").parquet(path))
    remove_own_folder(spark, staging)
    return path


#: A partition with more than one file below this size is rewritten by a compaction.
SMALL_FILE_BYTES = 32 << 20


def _open_compactions(spark: SparkSession, journal: str) -> list[str]:
    """Folders of compactions that staged their rows but did not finish."""
    if not path_exists(spark, journal):
        return []
    path, fs = _hadoop_path(spark, journal)
    runs = [status.getPath().toString() for status in fs.listStatus(path)]
    return [run for run in runs if path_exists(spark, join_path(run, "rows", "_SUCCESS"))
            and not path_exists(spark, join_path(run, "taken_over"))]


def compact_table(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Rewrite the partitions that hold a key more than once or are scattered over small files.

    Returns (zone, year, month, rows_before) of all partitions.  The compacted rows are staged in full before any
    partition is replaced.  If a run stops in between, the next one takes the staged rows up again beside the stored
    ones, so no key is lost, whatever has been stored meanwhile."""
    journal = join_path(root, "_compactions", dataset)
    schema, columns = S.LAKE_SCHEMAS[dataset], S.stored_columns(dataset)
    unfinished = _open_compactions(spark, journal)
    small = F.when(F.col("_metadata.file_size") < SMALL_FILE_BYTES, F.col("_metadata.file_path"))
    found = (read_table(spark, root, dataset).groupBy(*S.PARTITION_COLUMNS)
             .agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("timestamp").alias("keys"),
                  F.count_distinct(small).alias("small_files")).collect()) if path_exists(spark, table_path(root, dataset)) else []
    stale = {tuple(r[c] for c in S.PARTITION_COLUMNS) for r in found if r.rows_before > r.keys or r.small_files > 1}
    staged = [spark.read.schema(schema).parquet(join_path(run, "rows")) for run in unfinished]
    for rows in staged:
        stale |= {tuple(r) for r in touched_partitions(rows)}
    if stale:
        rows = read_table(spark, root, dataset, sorted(stale))
        for more in staged:
            rows = rows.unionByName(more)
        keys = ["timestamp", *S.PARTITION_COLUMNS]
        run = join_path(journal, uuid.uuid4().hex)
        latest_per_key(rows, keys, [c for c in columns if c not in keys]).select(*columns).write.parquet(join_path(run, "rows"))
        for done in unfinished:  # their rows are in the new run's
            spark.range(1).write.parquet(join_path(done, "taken_over"))
        _replace_staged(spark, join_path(run, "rows"), root, dataset)
        remove_own_folder(spark, run)
    return spark.createDataFrame([tuple(r)[:4] for r in found], "zone string, year string, month string, rows_before bigint")


def _replace_staged(spark: SparkSession, staged: str, root: str, dataset: str) -> None:
    """Replace each partition that the staged rows touch, sorted by time."""
    rows = spark.read.schema(S.LAKE_SCHEMAS[dataset]).parquet(staged)
    (rows.hint("rebalance", *S.PARTITION_COLUMNS).sortWithinPartitions(*S.PARTITION_COLUMNS, "timestamp")
     .write.partitionBy(*S.PARTITION_COLUMNS).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").parquet(table_path(root, dataset)))
