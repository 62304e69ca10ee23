"""Clean market tables built from a folder of raw landing feeds.

``MarketInputs`` is the lazy entry point every job uses: it reads the feeds,
applies the ingest rules and exposes the four clean tables

* ``day_ahead``  (P)  timestamp, zone, price_eur_mwh, year, month
* ``intraday``   (ID) timestamp, zone, vwap_eur_mwh, volume_mw, year, month
* ``load``       (L)  timestamp, zone, load_mw, year, month
* ``generation`` (G)  timestamp, zone, six fuel columns, year, month

Each clean table is the output of one aggregation keyed by
``(timestamp, zone)``, so joins between them reuse that hash partitioning
instead of shuffling again.

``MarketInputs.from_lake`` serves the same tables from an ingested lake
instead, so repeated analyses read the stored tables (with partition pruning),
one row per zone and hour, rather than re-running the ingest rules.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas as S
from wattlake.operators import ingest
from wattlake.operators.dedup import latest_per_key
from wattlake.operators.dimension import known_zones
from wattlake.settings import use_small_reads, use_utc
from wattlake.sources import feeds, lake


class MarketInputs:
    def __init__(self, spark: SparkSession, source_dir: str, lake_root: str | None = None):
        self.spark = use_small_reads(use_utc(spark))
        self.source_dir = source_dir
        self.lake_root = lake_root
        self._checked: dict[str, ingest.Checked] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_lake(cls, spark: SparkSession, source_dir: str, lake_root: str) -> "MarketInputs":
        """Clean tables read from ``lake_root``; dimension tables and raw feeds
        still come from ``source_dir``."""
        return cls(spark, source_dir, lake_root)

    def feed(self, dataset: str) -> DataFrame:
        return feeds.read_table(self.spark, self.source_dir, S.FEED_OF[dataset])

    @cached_property
    def zone_master(self) -> DataFrame:
        return feeds.read_zone_master(self.spark, self.source_dir)

    @cached_property
    def zones(self) -> DataFrame:
        return known_zones(self.zone_master)

    @cached_property
    def fuel_quotes(self) -> DataFrame:
        return feeds.read_fuel_quotes(self.spark, self.source_dir)

    @cached_property
    def ingest_batches(self) -> DataFrame:
        return feeds.read_ingest_batches(self.spark, self.source_dir)

    def checked(self, dataset: str, feed: DataFrame | None = None) -> ingest.Checked:
        if feed is not None:
            return ingest.CHECKS[dataset](feed, self.zones)
        if dataset not in self._checked:
            self._checked[dataset] = ingest.CHECKS[dataset](self.feed(dataset), self.zones)
        return self._checked[dataset]

    def clean(self, dataset: str) -> DataFrame:
        """Clean rows with lineage (stored layout)."""
        if dataset not in self._clean:
            if self.lake_root is not None:
                # window runs append, so overlapping ones store an hour more than once
                stored = lake.read_table(self.spark, self.lake_root, dataset)
                keys = ["timestamp", *S.PARTITION_COLUMNS]
                payload = [c for c in S.stored_columns(dataset) if c not in keys]
                self._clean[dataset] = latest_per_key(stored, keys, payload).select(*S.stored_columns(dataset))
            else:
                self._clean[dataset] = ingest.CLEANERS[dataset](self.checked(dataset))
        return self._clean[dataset]

    def public(self, dataset: str) -> DataFrame:
        return ingest.public_rows(dataset, self.clean(dataset))

    @property
    def day_ahead(self) -> DataFrame:
        return self.public(S.DAY_AHEAD)

    @property
    def intraday(self) -> DataFrame:
        return self.public(S.INTRADAY)

    @property
    def load(self) -> DataFrame:
        return self.public(S.LOAD)

    @property
    def generation(self) -> DataFrame:
        return self.public(S.GENERATION)

    def rejected(self) -> DataFrame:
        """Quarantine rows of all four feeds."""
        out = None
        for ds in S.DATASETS:
            r = self.checked(ds).rejected
            out = r if out is None else out.unionByName(r)
        return out
