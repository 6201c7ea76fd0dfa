"""One run over captured responses: what is published is what is loaded, and models follow it."""

from busflow import jobs, schemas
from busflow.operators import normalize
from busflow.plans import producer
from busflow.plans.pipeline import MODEL_NAMES, Models
from pyspark.sql import functions as F


def direct_models(messages):
    """Models over the messages themselves, without landing and loading."""
    def raw(topic):
        fields = normalize.message_fields(F.col("value"), topic).alias("m")
        rows = messages.where(F.col("topic") == topic).select(fields, F.struct(*producer.PLACE).alias("ingest_seq")).select("m.*", "ingest_seq")
        instants = [n for n, t in schemas.FIELDS_OF_TOPIC[topic] if t == schemas.T]
        return rows.withColumns({n: F.col(n).try_cast("timestamp") for n in instants})

    return Models(raw(schemas.ARRIVALS_TOPIC), raw(schemas.STATUS_TOPIC), raw(schemas.STOPS_TOPIC))


def test_published_messages_are_loaded_and_modelled(spark, sf001):
    got = {(r["stage"], r["name"]): r["rows"] for r in jobs.replay_captures(spark, sf001).collect()}
    counts = {r["topic"]: r["n"] for r in jobs.batch_counts(spark, sf001).groupBy("topic").agg(F.sum("n").alias("n")).collect()}
    topics = {"arrivals": schemas.ARRIVALS_TOPIC, "line_status": schemas.STATUS_TOPIC, "stop_points": schemas.STOPS_TOPIC}
    assert len(got) == 9 + len(MODEL_NAMES)
    for feed, topic in topics.items():
        assert got["published", feed] == counts[topic] == got["loaded", feed] + got["quarantined", feed]
    models = direct_models(producer.feeds(spark.read.schema(schemas.API_RESPONSES).parquet(f"{sf001}/api_responses.parquet")).cache())
    for name in MODEL_NAMES:
        assert got["model", name] == models.model(name).count(), name
