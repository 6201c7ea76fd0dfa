"""The live arrivals board: every prediction still alive, at its newest reading.

Every micro-batch appends the newest reading of each prediction it holds to a changelog, and
takes the predictions off the board whose time to live has passed since the batch before.
Changes rank by the time and load order of their reading, not by when they were logged, so an
older reading that lands late neither replaces a newer one nor brings an expired prediction
back.  The changelog is all that is remembered: a prediction costs a row of a batch, however
many there are.

"Now" is the latest time at which any prediction was read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow.operators.dedup import keep_one
from busflow.operators.joins import sized
from busflow.streaming import keyed

# A reading that lands later than this after the newest one is left out.
LATENESS = dt.timedelta(days=400)

BOARD_COLUMNS = ["trip_id", "naptan_id", "station_name", "line_id", "destination_name", "expected_arrival"]
STATUS_COLUMNS = ["status_severity", "severity_description", "reason"]
# Which change of a prediction counts; taking a reading off comes after putting it on.
RANK = ("read_at", "ingest_seq", keyed.DELETED_COLUMN)


def _readings(rows: DataFrame) -> DataFrame:
    """What the board needs of each reading, instants as microseconds."""
    return rows.where(F.col("id").isNotNull() & F.col("timing_read").isNotNull()).select(
        F.col("id").alias("trip_id"), F.col("naptanId").alias("naptan_id"), F.col("stationName").alias("station_name"),
        F.col("lineId").alias("line_id"), F.col("destinationName").alias("destination_name"),
        F.unix_micros("expectedArrival").alias("expected_arrival"), F.unix_micros("timing_read").alias("read_at"),
        F.unix_micros("timeToLive").alias("alive_until"), "ingest_seq")


def _follow(changelog: str, lateness: dt.timedelta) -> Callable[[DataFrame, int], None]:
    """The function that appends a batch's changes of the board to ``changelog``."""
    behind = int(lateness.total_seconds() * 1_000_000)

    def follow(batch: DataFrame, number: int) -> None:
        readings, before = _readings(batch), None
        try:
            # A batch that runs again after a stop finds what it found the first time.
            log = batch.sparkSession.read.parquet(changelog).where(F.col(keyed.BATCH_COLUMN) < number)
            before = log.agg(F.max("read_at")).first()[0]
        except AnalysisException:  # nothing has been logged
            pass
        if before is not None:
            readings = readings.where(F.col("read_at") >= before - behind)
        now = max((t for t in (before, readings.agg(F.max("read_at")).first()[0]) if t is not None), default=None)
        expired = F.coalesce(F.col("alive_until") <= F.lit(now).cast("bigint"), F.lit(True))
        changes = keep_one(readings, ["trip_id"], [F.col("read_at"), F.col("ingest_seq")], "max").withColumn(
            keyed.DELETED_COLUMN, expired)
        if before is not None:
            # A newer reading of the same prediction outranks this, so there is no need to look for one.
            gone = log.where((F.col("alive_until") > before) & (F.col("alive_until") <= now) & ~F.col(keyed.DELETED_COLUMN))
            changes = changes.unionByName(gone.drop(keyed.BATCH_COLUMN).withColumn(keyed.DELETED_COLUMN, F.lit(True)))
        keyed.changelog_writer(changelog)(changes, number)

    return follow


def follow_arrivals(stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True,
                    state_partitions: int | None = None, lateness: dt.timedelta = LATENESS) -> StreamingQuery:
    """Keep the board's changelog while readings (rows of the arrivals history) stream in.

    Readings without an id or a read time are ignored, and so are those read more than
    ``lateness`` before the newest one of earlier batches.  Started again after a stop, the
    query goes on from its checkpoint.  ``state_partitions`` is the number of partitions in
    which a batch's readings are compared.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_follow(changelog, lateness))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return keyed.start_with_partitions(stream.sparkSession, writer, state_partitions)


# The board after a whole arrivals history, over the tables and staged statuses.
LIVE_BOARD_SQL = """
WITH readings AS (
  SELECT * FROM arrivals_raw WHERE id IS NOT NULL AND timing_read IS NOT NULL
), newest AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY timing_read DESC, ingest_seq DESC) = 1
)
SELECT n.id AS trip_id, n.naptanId AS naptan_id, n.stationName AS station_name, n.lineId AS line_id,
       n.destinationName AS destination_name, n.expectedArrival AS expected_arrival,
       s.status_severity, s.severity_description, s.reason
FROM newest n LEFT JOIN stg_line_status s ON s.line_id = n.lineId
WHERE n.timeToLive > (SELECT max(timing_read) FROM readings)
"""


def live_board(spark: SparkSession, changelog: str, stg_status: DataFrame, base: str | None = None) -> DataFrame:
    """The board as it stands, with each line's current status (NULL for a line without one).

    ``base`` names a folder to which :func:`busflow.streaming.keyed.compact` has folded the
    changelog by :data:`RANK`, if any.
    """
    alive = keyed.newest(spark, changelog, ["trip_id"], base, RANK).where(~F.col(keyed.DELETED_COLUMN))
    board = alive.withColumn("expected_arrival", F.timestamp_micros("expected_arrival")).select(*BOARD_COLUMNS)
    status = sized(stg_status.select("line_id", *STATUS_COLUMNS))
    return board.join(status, "line_id", "left").select(*BOARD_COLUMNS, *STATUS_COLUMNS)
