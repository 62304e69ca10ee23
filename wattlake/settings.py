"""Session settings and storage locations shared by every job.

All market times are UTC instants.  Jobs pin the session time zone to UTC so
that hour, date and partition derivations never depend on the machine.

Jobs that write (ingest, upsert, export) need a folder every executor can
reach.  It is taken from the session: ``wattlake.lake.root`` if set, else the
cluster's ``spark.checkpoint.dir``.  Only a local-mode session with neither
set gets a private scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

LAKE_ROOT_CONF = "wattlake.lake.root"

# How the market tables are read, unless the session sets it.  Landing feeds are packed about twentyfold: a task
# that reads Spark's default of 128 MiB sorts gigabytes of rows.  Small lake files are read as many at a time as before.
READ_CONF = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.files.openCostInBytes": 512 << 10}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_reads(spark: SparkSession) -> SparkSession:
    """Keep the rows that one task reads and sorts few enough for its memory, however large a feed is (idempotent)."""
    for name, size in READ_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(size))
    return spark


def for_each_table(spark: SparkSession, tables: Iterable[str], job: Callable[[str], Result]) -> list[Result]:
    """The results of `job` for each table, in order.  The jobs run at the same time: while the files of one table are
    planned, committed or listed, the cores work on another."""
    tables = list(tables)
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        # wrapped anew for each table, so that no two jobs share their Spark properties
        running = [pool.submit(inheritable_thread_target(spark)(job), table) for table in tables]
        return [r.result() for r in running]


def utc_instant(value: datetime) -> datetime:
    """A time bound as an aware UTC instant; one without a time zone means UTC,
    whatever clock zone the calling machine has."""
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A local
    session without one gets a fresh scratch folder; a cluster session without
    one is a configuration error, since machine-local folders are not shared.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # remote session: only the configuration is visible
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="wattlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder under which jobs create lake tables and exports."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/wattlake"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one job run under the lake root."""
    return f"{lake_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)
