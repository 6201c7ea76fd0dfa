"""Stored tables maintained by merging batches into them by key.

A ``KeyedStore`` keeps one row per key: a new key is inserted, and a known key's
row is replaced only when the incoming row ranks better under the store's rule.
The rule decides the winner whatever the order of the batches, and merging a
batch again changes nothing.

Rows are spread over ``buckets`` by a hash of the key, and a merge rewrites only
the buckets its batch touches, as a new version::

    <path>/version=<v>/bucket=<b>/part-*.parquet
    <path>/_manifest/                 (version, bucket) pairs, appended after each commit

Readers take, for every bucket, the newest version listed in the manifest, so a
merge that fails before its manifest entry is invisible and can be run again, and
nothing is ever deleted.  The bucket count bounds the work per merge: choose it so a bucket
holds a few hundred megabytes.  Merges into one store must run one at a time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.dedup import keep_one
from busflow.plans import staging

BUCKET = "bucket"
VERSION = "version"


class KeyedStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        rank: Callable[[], list[Column]],
        pick: str,
        prepare: Callable[[DataFrame], DataFrame],
        buckets: int = 64,
    ):
        """``prepare`` turns an incoming batch into store rows (the key, the
        store's columns and the columns ``rank`` reads)."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.rank = rank
        self.pick = pick
        self.prepare = prepare
        self.buckets = buckets

    @property
    def manifest(self) -> str:
        return f"{self.path}/_manifest"

    def _latest(self) -> dict[int, int]:
        """Newest committed version of every bucket (a small table)."""
        try:
            m = self.spark.read.parquet(self.manifest)
        except AnalysisException:
            return {}
        return {r[0]: r[1] for r in m.groupBy(BUCKET).agg(F.max(VERSION)).collect()}

    def _read(self, latest: dict[int, int], buckets: set[int] | None = None) -> DataFrame | None:
        paths = [
            f"{self.path}/{VERSION}={v}/{BUCKET}={b}"
            for b, v in sorted(latest.items()) if buckets is None or b in buckets
        ]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop(VERSION)

    def current(self) -> DataFrame:
        """The stored table: one row per key."""
        latest = self._latest()
        df = self._read(latest)
        if df is None:
            raise ValueError(f"nothing has been merged into {self.path}")
        return df.drop(BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` into the store and return the new version number."""
        prepared = self.prepare(batch)
        # The touched buckets follow from the keys alone; at most ``buckets`` values reach the driver.
        touched = {r[0] for r in prepared.select(self._bucket().alias(BUCKET)).distinct().collect()}
        incoming = keep_one(prepared, [self.key], self.rank(), self.pick).withColumn(BUCKET, self._bucket())
        latest = self._latest()
        newest = max(latest.values(), default=-1)
        if not touched:
            return newest
        # The time makes the folder new on every attempt, so a stopped merge never blocks the next one.
        version = max(newest + 1, int(time.time() * 1_000_000))
        stored = self._read(latest, touched)
        merged = incoming if stored is None else stored.unionByName(incoming)
        # Spread by bucket, the rows of a key are together as well, and one task writes each bucket.
        merged = keep_one(merged.repartition(BUCKET), [BUCKET, self.key], self.rank(), self.pick)
        merged.write.partitionBy(BUCKET).parquet(f"{self.path}/{VERSION}={version}")
        entries = self.spark.createDataFrame([(b, version) for b in sorted(touched)], f"{BUCKET} int, {VERSION} bigint")
        entries.coalesce(1).write.mode("append").parquet(self.manifest)
        return version


def _stage_arrival_batch(raw: DataFrame) -> DataFrame:
    return staging.rename_arrivals(raw, keep=("ingest_seq",))


def staged_arrival_rank() -> list[Column]:
    """The staging rule on staged names: earliest reading, NULL earliest, then lowest load order."""
    return [F.col("timing_read").isNotNull(), F.col("timing_read"), F.col("ingest_seq")]


def arrivals_store(spark: SparkSession, path: str, buckets: int = 64) -> KeyedStore:
    """Staged arrivals, merged by ``trip_id`` under the staging rule."""
    return KeyedStore(spark, path, "trip_id", staged_arrival_rank, "min", _stage_arrival_batch, buckets)


def _stage_status_batch(raw: DataFrame) -> DataFrame:
    return staging.rename_status(raw, keep=("ingest_seq",))


def staged_status_rank() -> list[Column]:
    """Latest ``created_at`` (NULL oldest), then highest load order, under ``pick='max'``."""
    return [F.col("created_at").isNotNull(), F.col("created_at"), F.col("ingest_seq")]


def line_status_store(spark: SparkSession, path: str, buckets: int = 16) -> KeyedStore:
    """Current line statuses, merged by ``line_id`` under the staging rule."""
    return KeyedStore(spark, path, "line_id", staged_status_rank, "max", _stage_status_batch, buckets)
