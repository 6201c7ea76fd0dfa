"""Keep the best-ranked row per key while rows stream in.

The winning row of every key is Spark aggregation state (``min_by``/``max_by``
over the whole row, ranked by a struct), so a row that arrives late but ranks
better replaces the kept one, with no lateness bound.  Each micro-batch emits
the keys it changed (update mode); they are appended to a changelog with the
batch id, and the current table is the newest changelog row of every key.  A
micro-batch retried after a failure appends the same rows again, which the
newest-row rule makes harmless, so a restart from the checkpoint neither loses
nor double counts.

The state holds one row per key for ever; use the RocksDB state store
(:data:`ROCKSDB_PROVIDER`) for large key spaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.errors import AnalysisException

from busflow.operators.dedup import keep_one, keep_one_aggregate
from busflow.sources.tables import read_current, write_replacing

BATCH_COLUMN = "__batch_id"
# State store kept on local disk and checkpointed incrementally, suited to one
# row per key for ever; set it as spark.sql.streaming.stateStore.providerClass.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DELETED_COLUMN = "__deleted"


def changelog_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's changed rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle partitions for its state.

    A stateful query fixes its number of state partitions when it first starts
    (later restarts keep it from the checkpoint), so it should be sized for the
    state it will hold: small for a test, large for years of predictions.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_keyed(
    stream: DataFrame,
    keys: list[str],
    rank: list,
    pick: str,
    changelog: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the keyed stream; ``transform`` maps the changed kept rows before they are logged."""
    kept = keep_one_aggregate(stream, keys, rank, pick)
    writer = (
        kept.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog, transform))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return start_with_partitions(stream.sparkSession, writer, state_partitions)


def newest(spark: SparkSession, changelog: str, keys: list[str], base: str | None = None,
           rank: tuple[str, ...] = (BATCH_COLUMN,)) -> DataFrame:
    """Newest row per key (tombstones included) over the base and the later changelog.

    The newest row is the one logged last, or the highest by the columns ``rank``.
    """
    log = spark.read.parquet(changelog)
    if base is not None:
        try:
            compacted = read_current(spark, base)
        except AnalysisException:
            compacted = None
        if compacted is not None:
            upto = compacted.agg(F.max(BATCH_COLUMN)).first()[0]
            log = compacted.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(-1 if upto is None else upto)), allowMissingColumns=True)
    return keep_one(log, keys, [F.col(c) for c in rank], "max")


def compact(spark: SparkSession, changelog: str, keys: list[str], base: str, rank: tuple[str, ...] = (BATCH_COLUMN,)) -> str:
    """Write the newest row of every key as a new build of ``base``.

    Later reads start from the base and only read the changelog batches after
    it, so their cost follows the number of keys and recent changes rather than
    every change ever logged.  Run it now and then, while or after the stream
    runs; nothing is deleted.
    """
    return write_replacing(newest(spark, changelog, keys, base, rank), base)


def current(spark: SparkSession, changelog: str, keys: list[str], schema_columns: list[str],
            base: str | None = None) -> DataFrame:
    """The current table: the newest row of every key, tombstones dropped.

    With ``base`` (see :func:`compact`) only the changelog after it is read.
    """
    rows = newest(spark, changelog, keys, base)
    if DELETED_COLUMN in rows.columns:
        rows = rows.where(~F.coalesce(F.col(DELETED_COLUMN), F.lit(False)))
    return rows.select(*schema_columns)
