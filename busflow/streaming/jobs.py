"""The streaming jobs of the pipeline, over any streaming source of raw rows or
captured responses (a file stream of Parquet tables, or a message bus)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow.operators import normalize
from busflow.operators.joins import sized
from busflow.plans import models, staging
from busflow.plans.producer import message_keys_streaming
from busflow.streaming import keyed


def resolve_late_arrivals(stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep each prediction's earliest reading (staged) as the history streams in."""
    return keyed.start_keyed(
        stream.drop("tripId"), ["id"], staging.arrival_rank(), "min", changelog, checkpoint,
        transform=staging.rename_arrivals, available_now=available_now, state_partitions=state_partitions,
    )


def resolved_arrivals(spark: SparkSession, changelog: str, base: str | None = None) -> DataFrame:
    """The current table of the stream's changelog (from a compacted ``base`` when given)."""
    return keyed.current(spark, changelog, ["trip_id"], staging.STAGED_ARRIVAL_COLUMNS, base)


def latest_line_status(stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep each line's latest status (staged) as statuses stream in."""
    return keyed.start_keyed(
        stream, ["id"], staging.status_rank(), "max", changelog, checkpoint,
        transform=staging.rename_status, available_now=available_now, state_partitions=state_partitions,
    )


def current_line_status(spark: SparkSession, changelog: str, base: str | None = None) -> DataFrame:
    """The current table of the stream's changelog (from a compacted ``base`` when given)."""
    return keyed.current(spark, changelog, ["line_id"], staging.STAGED_STATUS_COLUMNS, base)


def arrivals_enriched(
    stream: DataFrame, stg_stops: DataFrame, stg_status: DataFrame, changelog: str, checkpoint: str,
    available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Enrich each prediction's kept reading with static stop and status snapshots.

    When a late, earlier reading replaces a kept one, its enriched row is
    replaced too; when the new reading no longer joins (unknown stop, line
    without status), a tombstone removes the old enriched row.
    """
    stops = sized(stg_stops.select("naptan_id", "common_name", "latitude", "longitude"))
    status = sized(stg_status.select("line_id", "status_severity"))

    def enrich(changed: DataFrame) -> DataFrame:
        staged = staging.rename_arrivals(changed)
        joined = staged.join(stops.withColumn("__stop_ok", F.lit(True)), "naptan_id", "left").join(
            status.withColumn("__status_ok", F.lit(True)), "line_id", "left"
        )
        gone = F.col("__stop_ok").isNull() | F.col("__status_ok").isNull()
        return joined.select(*models.ENRICHED_COLUMNS, gone.alias(keyed.DELETED_COLUMN))

    return keyed.start_keyed(
        stream.drop("tripId"), ["id"], staging.arrival_rank(), "min", changelog, checkpoint,
        transform=enrich, available_now=available_now, state_partitions=state_partitions,
    )


def current_enriched(spark: SparkSession, changelog: str, base: str | None = None) -> DataFrame:
    """The current table of the stream's changelog (from a compacted ``base`` when given)."""
    return keyed.current(spark, changelog, ["trip_id"], models.ENRICHED_COLUMNS, base)


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by=()) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.outputMode("append").start()


def ingest_arrivals(responses: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Normalise arrival responses as they arrive and publish their messages.

    The sink stores each accepted prediction's 26 fields, its position and its
    message (``topic``, ``value``); Spark's file sink commits every micro-batch
    exactly once, so a restart neither loses nor repeats a message.
    """
    rows = normalize.ingest_arrivals(responses)
    return _file_sink(normalize.arrival_messages(rows, tuple(rows.columns)), path, checkpoint, available_now)


def ingest_line_status(responses: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Normalise line-status responses as they arrive and publish their messages."""
    rows = normalize.ingest_line_status(responses)
    return _file_sink(normalize.status_messages(rows, tuple(rows.columns)), path, checkpoint, available_now)


def batch_counts(responses: DataFrame, changelog: str, checkpoint: str, available_now: bool = True,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Messages per topic and poll on the live response stream.

    Counts are aggregation state, so a poll split over several micro-batches
    still ends with one total; every batch logs the counts it changed.
    """
    counts = message_keys_streaming(responses).groupBy("topic", "poll_id").agg(F.count(F.lit(1)).alias("n"))
    w = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed.changelog_writer(changelog))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return keyed.start_with_partitions(responses.sparkSession, w, state_partitions)


def current_batch_counts(spark: SparkSession, changelog: str, base: str | None = None) -> DataFrame:
    """The current table of the stream's changelog (from a compacted ``base`` when given)."""
    return keyed.current(spark, changelog, ["topic", "poll_id"], ["topic", "poll_id", "n"], base)
