"""The producer as a batch job: captured responses in, feed messages out.

Arrivals and statuses are published for every poll, stop lists once per
capture.  Messages carry the poll id of the response they came from, so the
per-poll counts can be reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow import schemas
from busflow.operators import normalize


# A message's place in the captures: its response, and one or two positions in it.
PLACE = ["response_id", "pos", "status_pos"]
FURTHER_DDL = "poll_id bigint, response_id bigint, pos int, status_pos int"


def _placed(messages: DataFrame, pos: str = "pos", status_pos: Column | None = None) -> DataFrame:
    second = F.lit(0) if status_pos is None else status_pos
    return messages.select("topic", "value", "poll_id", "response_id", F.col(pos).cast("int").alias("pos"), second.alias("status_pos"))


def arrival_feed(responses: DataFrame) -> DataFrame:
    """The arrivals topic's messages with their poll and their place in the captures."""
    return _placed(normalize.arrival_messages(normalize.ingest_arrivals(responses, ("poll_id",)), ("poll_id", "response_id", "pos")))


def status_feed(responses: DataFrame) -> DataFrame:
    """The line-status topic's messages with their poll and their place in the captures."""
    rows = normalize.ingest_line_status(responses, ("poll_id",))
    keep = ("poll_id", "response_id", "line_pos", "status_pos")
    return _placed(normalize.status_messages(rows, keep), "line_pos", F.col("status_pos"))


def stop_feed(responses: DataFrame) -> DataFrame:
    """The stop topic's messages with their capture and the place of the listing that was kept."""
    rows = normalize.ingest_stop_points(responses, ("response_id", "pos"))
    return _placed(normalize.stop_messages(rows, ("poll_id", "response_id", "pos")))


def feeds(responses: DataFrame) -> DataFrame:
    """Every message the producer publishes: ``topic``, ``value``, ``poll_id`` and :data:`PLACE`.

    The poll id of an arrival or status row is carried through the explode from
    its response row, so no join is needed.
    """
    return arrival_feed(responses).unionByName(status_feed(responses)).unionByName(stop_feed(responses))


def published_messages(responses: DataFrame) -> DataFrame:
    """``(poll_id, topic, value)`` of every message the producer publishes."""
    return feeds(responses).select("poll_id", "topic", "value")


def message_keys_streaming(responses: DataFrame) -> DataFrame:
    """``(topic, poll_id)`` of every message the producer publishes, on a stream.

    Streams cannot rank rows with a window, so a capture's stop listings are
    reduced with ``dropDuplicates`` on (poll_id, naptanId): which listing is
    kept does not change the count.
    """
    a = normalize.ingest_arrivals(responses, ("poll_id",)).select(
        F.lit(schemas.ARRIVALS_TOPIC).alias("topic"), "poll_id")
    s = normalize.ingest_line_status(responses, ("poll_id",)).select(
        F.lit(schemas.STATUS_TOPIC).alias("topic"), "poll_id")
    st = normalize.stop_listings(responses).dropDuplicates(["poll_id", "naptanId"]).select(
        F.lit(schemas.STOPS_TOPIC).alias("topic"), "poll_id")
    return a.unionByName(s).unionByName(st)


def all_feeds(responses: DataFrame) -> DataFrame:
    """The multiset of ``(topic, value)`` messages published for the captured responses."""
    return published_messages(responses).select("topic", "value")


def batch_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic and poll: ``(topic, poll_id, n)``."""
    return messages.groupBy("topic", "poll_id").agg(F.count(F.lit(1)).alias("n"))
