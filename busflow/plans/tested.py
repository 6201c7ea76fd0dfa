"""Loads that test every landed file before its rows reach the arrivals history.

A file with a record that fails a test is held back whole, for repair and a later load, and
stops no other file.  Records that don't fit the feed's schema are quarantined with their
raw text; they hold nothing back.  A load is written aside and appears at once, so one that
stops midway leaves nothing, and a file that has been loaded isn't loaded again.

::

    <root>/loads/load=<n>/outcome=<loaded, quarantined or held>/    records
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.plans import loads
from busflow.plans.data_tests import ACCEPTED_DIRECTIONS, ACCEPTED_MODES
from busflow.sources.files import Folders

HELD = "held"
FEED = loads.FEEDS["arrivals"]
COUNTS = ["num_records", "num_quarantined", "null_ids", "bad_directions", "bad_modes"]


def _fails() -> dict[str, Column]:
    """The tests of arrivals, as conditions that a failing record meets; a null direction or mode passes."""
    not_in = lambda column, accepted: F.coalesce(~F.col(column).isin(*accepted), F.lit(False))
    return {"null_ids": F.col("id").isNull(), "bad_directions": not_in("direction", ACCEPTED_DIRECTIONS),
            "bad_modes": not_in("modeName", ACCEPTED_MODES)}


class TestedLoads:
    __test__ = False  # of arrivals, not of this code

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.folders = spark, root.rstrip("/"), Folders(spark)
        self.folders.make(f"{self.root}/loads")

    def _records(self, outcome: str | None = None) -> DataFrame | None:
        """The stored records, or those of one outcome; None if there are none."""
        names = [f"{self.root}/loads/{load}" for load in self.folders.names(f"{self.root}/loads")]
        paths = [f"{load}/{part}" for load in names for part in self.folders.names(load)
                 if part == f"outcome={outcome}" or not outcome and part.startswith("outcome=")]
        return self.spark.read.option("basePath", f"{self.root}/loads").parquet(*paths) if paths else None

    def load(self, messages: DataFrame) -> DataFrame:
        """Test and load the landed ``messages``; rows of equal ``object_path`` are a file.

        Returns a row for each new file: its records, how many were quarantined and how many
        fail each test, and its ``status``, 'loaded' or 'held'.
        """
        new = messages.where(F.col("topic") == FEED.topic)
        before = self._records()
        if before is not None:
            done = before.where(F.col("status") == loads.LOADED).select("object_path").distinct()
            new = new.join(done, "object_path", "left_anti")
        rejected = F.col("outcome") == loads.QUARANTINED
        file = Window.partitionBy("object_path")
        count = lambda condition: F.count(F.when(condition, True)).over(file)
        tested = loads.validate(new, FEED).withColumns(
            {"num_records": count(F.lit(True)), "num_quarantined": count(rejected)} | {name: count(~rejected & fails) for name, fails in _fails().items()})
        held = sum(F.col(name) for name in _fails()) > 0
        kept_raw = held | rejected
        outcomes = F.filter(F.array(F.when(rejected, loads.QUARANTINED), F.when(held, HELD), F.when(~kept_raw, loads.LOADED)), lambda o: o.isNotNull())
        rows = tested.select(
            *[n for n, _ in FEED.fields], "msg_partition", "msg_offset", "object_path", F.when(kept_raw, F.col("value")).alias("value"),
            *COUNTS, F.when(held, HELD).otherwise(loads.LOADED).alias("status"), F.explode(outcomes).alias("outcome"))
        number = len(self.folders.names(f"{self.root}/loads"))
        aside, path = f"{self.root}/_aside/{uuid.uuid4().hex}", f"{self.root}/loads/load={number:08d}"
        rows.write.partitionBy("outcome").parquet(aside)
        self.folders.move(aside, path)
        stored = self.spark.read.schema(rows.drop("outcome").schema).option("recursiveFileLookup", True).parquet(path)
        return stored.groupBy("object_path").agg(*[F.max(c).alias(c) for c in COUNTS], F.max("status").alias("status"))

    def _found(self, outcome: str, columns: list[str]) -> DataFrame:
        rows = self._records(outcome)
        if rows is None:
            known = {n: t.simpleString() for n, t in FEED.fields} | {"msg_partition": "int", "msg_offset": "bigint"}
            return self.spark.createDataFrame([], ", ".join(f"`{c}` {known.get(c, 'string')}" for c in columns))
        return rows.select(*columns)

    def history(self) -> DataFrame:
        """The arrivals history: the records of all loaded files."""
        return self._found(loads.LOADED, [n for n, _ in FEED.fields] + ["msg_partition", "msg_offset"])

    def quarantine(self) -> DataFrame:
        """The records that don't fit the schema."""
        return self._found(loads.QUARANTINED, ["object_path", "msg_partition", "msg_offset", "value"])

    def held(self) -> DataFrame:
        """All records of the files that are held back, as they last landed."""
        columns = ["object_path", "msg_partition", "msg_offset", "value"]
        rows, every = self._found(HELD, [*columns, "load"]), self._records()
        if every is None:
            return rows.select(*columns)
        newest = every.groupBy("object_path").agg(F.max("load").alias("load"), F.max_by("status", "load").alias("status"))
        return rows.join(newest.where(F.col("status") == HELD), ["object_path", "load"], "left_semi").select(*columns)


def _text(name: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string(value, '$.{name}') END"


TESTED_FILES_SQL = f"""
WITH tested AS (
  SELECT object_path, ok, {_text("id")} IS NULL AS no_id,
         coalesce({_text("direction")} NOT IN ('inbound', 'outbound'), FALSE) AS bad_direction,
         coalesce({_text("modeName")} <> 'bus', FALSE) AS bad_mode
  FROM ({loads.validation_sql(FEED)})
), files AS (
  SELECT object_path, count(*) AS num_records, count(*) FILTER (WHERE NOT ok) AS num_quarantined,
         count(*) FILTER (WHERE ok AND no_id) AS null_ids, count(*) FILTER (WHERE ok AND bad_direction) AS bad_directions,
         count(*) FILTER (WHERE ok AND bad_mode) AS bad_modes
  FROM tested GROUP BY object_path
)
SELECT *, CASE WHEN null_ids + bad_directions + bad_modes > 0 THEN 'held' ELSE 'loaded' END AS status FROM files
"""
