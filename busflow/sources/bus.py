"""The three feed topics on a message broker, through Spark's Kafka source and sink.

Messages are keyless UTF-8 JSON values.  Read back, a record carries its topic,
partition and offset, the same columns the landing and load jobs take from a
table of feed messages, so either can feed them.  Spark's Kafka connector must
be on the class path (``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow import schemas

TOPICS = [schemas.ARRIVALS_TOPIC, schemas.STATUS_TOPIC, schemas.STOPS_TOPIC]


# Messages per micro-batch; bounds the largest group a landing batch can hand to one task.
MAX_OFFSETS_PER_TRIGGER = 5_000_000


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str] = TOPICS,
                starting_offsets: str = "earliest",
                max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Stream every message of ``topics``, all partitions, as
    ``(topic, msg_partition, msg_offset, value, landed_at)``.

    Micro-batches hold at most ``max_offsets_per_trigger`` messages, so a
    backlog is worked off in bounded steps.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("landed_at"),
    )


def publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str) -> StreamingQuery:
    """Send a stream of ``(topic, value)`` messages, one keyless message per row."""
    return (
        messages.select("topic", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
