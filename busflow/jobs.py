"""Ready-made jobs: each takes a session and the folder holding the input
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that store tables, land files or keep checkpoints write below the
session's shared folder (``spark.checkpoint.dir``), in a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow import schemas
from busflow.operators import normalize, quality
from busflow.plans import data_tests, history, loads, producer, rebuild, reports, service
from busflow.plans.lake import Lake, retain_recent
from busflow.plans.pipeline import Models, model_counts_sql, with_stored_arrivals
from busflow.plans.pipeline import build_models as _build_models
from busflow.plans.tested import TestedLoads
from busflow.session import prepare, run_dir, shared_root
from busflow.sources import fetch
from busflow.sources.dated import DatedTable
from busflow.sources.tables import read_table, stream_table, write_replacing
from busflow.sources.topics import Topics


def _models(spark: SparkSession, root: str) -> Models:
    prepare(spark)
    return Models.from_tables(spark, root)


# --- staged, intermediate and mart models ------------------------------------

def stg_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals, exposed as the view ``stg_arrivals``: each prediction's earliest reading."""
    m = _models(spark, root)
    m.register_staged_views(spark)
    return spark.table("stg_arrivals")


def stg_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Staged line status, exposed as the view ``stg_line_status``: each line's latest status."""
    m = _models(spark, root)
    m.register_staged_views(spark)
    return spark.table("stg_line_status")


def stg_stop_points(spark: SparkSession, root: str) -> DataFrame:
    """Staged stops, exposed as the view ``stg_stop_points``: one copy per stop id."""
    m = _models(spark, root)
    m.register_staged_views(spark)
    return spark.table("stg_stop_points")


def int_arrivals_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals at known stops on lines with a status, with stop name, position and severity."""
    return _models(spark, root).int_arrivals_enriched


def int_line_health(spark: SparkSession, root: str) -> DataFrame:
    """Every staged arrival with its line's current status (NULL when the line has none)."""
    return _models(spark, root).int_line_health


def warehouse(spark: SparkSession) -> str:
    """The folder of the stored models; :func:`busflow.sources.tables.read_current` opens
    ``<warehouse>/<model>`` in later jobs."""
    return f"{shared_root(spark)}/busflow/warehouse"


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` with ``df`` in full and return what was stored."""
    quality.enforce_contract(name, df)
    return spark.read.parquet(write_replacing(df, f"{warehouse(spark)}/{name}"))


def fct_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact, stored: staged arrivals on lines with a status, with that status."""
    return _stored(spark, "fct_arrivals", _models(spark, root).fct_arrivals)


def dim_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line dimension, stored: distinct line id and name pairs of enriched arrivals."""
    return _stored(spark, "dim_lines", _models(spark, root).dim_lines)


def dim_stoppoints(spark: SparkSession, root: str) -> DataFrame:
    """The stop dimension, stored: distinct stops with an enriched arrival."""
    return _stored(spark, "dim_stoppoints", _models(spark, root).dim_stoppoints)


# --- reports -------------------------------------------------------------------

def active_stops(spark: SparkSession, root: str) -> DataFrame:
    """The ten stops with the most enriched arrivals, stored."""
    return _stored(spark, "active_stops", _models(spark, root).active_stops)


def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten station names with the most fact rows, stored."""
    return _stored(spark, "busiest_stations", _models(spark, root).busiest_stations)


def time_to_station(spark: SparkSession, root: str) -> DataFrame:
    """The ten predictions with the longest mean wait, stored."""
    return _stored(spark, "time_to_station", _models(spark, root).time_to_station)


def line_delays(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose current status is delayed, with the status day, stored."""
    return _stored(spark, "line_delays", _models(spark, root).line_delays)


def line_delays_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose current status is delayed, with the status hour."""
    return reports.line_delays(_models(spark, root).int_line_health, grain="hour")


def arrivals_per_stop(spark: SparkSession, root: str) -> DataFrame:
    """Enriched arrivals counted per stop."""
    return reports.arrivals_per_stop(_models(spark, root).int_arrivals_enriched)


def arrivals_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows counted per station name."""
    return reports.arrivals_per_station(_models(spark, root).fct_arrivals)


def average_wait(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted wait per prediction over the whole fact."""
    return reports.average_wait(_models(spark, root).fct_arrivals)


def average_wait_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted wait per line over staged arrivals on lines with a status."""
    m = _models(spark, root)
    return reports.average_wait_by_line(m.stg_arrivals, m.stg_line_status)


def average_delay_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Mean slip of predicted arrival per line, from first to last reading."""
    m = _models(spark, root)
    return reports.average_delay_per_line(m.arrivals_raw, m.stg_line_status)


def station_congestion_index(spark: SparkSession, root: str) -> DataFrame:
    """Per stop: arrivals relative to the mean stop, lines, vehicles, wait and disrupted share."""
    return reports.station_congestion_index(_models(spark, root).int_arrivals_enriched)


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Build all twelve models (stored marts and reports, staged views) and count their rows."""
    return _build_models(spark, _models(spark, root), warehouse(spark))


# --- history ---------------------------------------------------------------------

def line_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status change of every line with the period it held, stored."""
    return _stored(spark, "line_status_history", history.line_status_history(_models(spark, root).line_status_raw))


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """When each predicted bus came, how late, and its line's status at that moment, stored."""
    periods = line_status_history(spark, root)
    return _stored(spark, "arrival_delays", history.arrival_delays(_models(spark, root).arrivals_raw, periods))


def disruption_impact(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, stops and mean delay of every line during every status period."""
    return history.disruption_impact(_models(spark, root).arrivals_raw, line_status_history(spark, root))


def headway_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between successive buses and the wait they cause, per line, direction and hour."""
    return history.headway_regularity(_models(spark, root).arrivals_raw)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean error of predicted arrival times per line and minutes ahead."""
    return history.prediction_accuracy(_models(spark, root).arrivals_raw)


def line_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Rides between stops and their median speed, per line, direction and hour."""
    m = _models(spark, root)
    return service.line_speeds(m.arrivals_raw, m.stop_points_raw)


def stop_dwell_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Enriched arrivals counted per stop and UTC hour."""
    return history.stop_dwell_by_hour(_models(spark, root).int_arrivals_enriched)


# --- data tests ----------------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated prediction ids of the staged arrivals."""
    return quality.check_unique(_models(spark, root).stg_arrivals, "trip_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals without a prediction id."""
    return quality.check_not_null(_models(spark, root).stg_arrivals, "trip_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrival directions other than inbound and outbound."""
    return quality.check_accepted_values(
        _models(spark, root).stg_arrivals, "direction", data_tests.ACCEPTED_DIRECTIONS
    )


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness of the arrivals and line-status sources at the current time."""
    m = _models(spark, root)
    return quality.check_freshness({
        "arrivals_raw": (m.arrivals_raw, "timing_source"),
        "line_status_raw": (m.line_status_raw, "created"),
    })


def source_freshness_at_capture(spark: SparkSession, root: str) -> DataFrame:
    """Freshness of both sources at the newest captured response."""
    m = _models(spark, root)
    newest = _responses(spark, root).agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    as_of = F.timestamp_micros(F.lit(newest).cast("bigint"))
    return quality.check_freshness({
        "arrivals_raw": (m.arrivals_raw, "timing_source"),
        "line_status_raw": (m.line_status_raw, "created"),
    }, as_of).select("source", as_of.alias("as_of"), "loaded_at", "age_seconds", "status")


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared column types of the fact and two reports against those of the tables as stored."""
    m = _models(spark, root)
    built = {name: spark.read.parquet(write_replacing(m.model(name), f"{run_dir(spark, 'contracts')}/{name}"))
             for name in quality.CONTRACTS}
    return quality.check_contracts(spark, built)


def _run(spark: SparkSession, root: str, tests) -> DataFrame:
    """Run ``tests``; when several tested models read the staged arrivals, the
    history is deduplicated once for all of them."""
    m = _models(spark, root)
    names = {t.model for t in tests}
    if len(names - {"stg_line_status", "stg_stop_points"}) > 1:
        m = with_stored_arrivals(spark, m, run_dir(spark, "tests"))
    return quality.run_tests({n: m.model(n) for n in names}, tests)


def test_stg_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The four data tests of the staged arrivals."""
    return _run(spark, root, data_tests.STG_ARRIVALS_TESTS)


def test_stg_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and completeness of the staged line status key."""
    return _run(spark, root, data_tests.STG_LINE_STATUS_TESTS)


def test_stg_stop_points(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and completeness of the staged stop key."""
    return _run(spark, root, data_tests.STG_STOP_POINTS_TESTS)


def test_fct_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and completeness of the fact's key."""
    return _run(spark, root, data_tests.FCT_ARRIVALS_TESTS)


def test_dim_lines(spark: SparkSession, root: str) -> DataFrame:
    """The tests of the line dimension."""
    return _run(spark, root, data_tests.DIM_LINES_TESTS)


def test_dim_stoppoints(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and completeness of the stop dimension's key."""
    return _run(spark, root, data_tests.DIM_STOPPOINTS_TESTS)


def test_report_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key tests of the three keyed reports."""
    return _run(spark, root, data_tests.REPORT_KEY_TESTS)


def run_all_tests(spark: SparkSession, root: str) -> DataFrame:
    """All 21 data tests of the models with their failure counts."""
    return _run(spark, root, data_tests.ALL_TESTS)


# --- producer: captured responses to feed messages ------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return _dealt_out(read_table(spark, root, "api_responses"))


def _dealt_out(texts: DataFrame) -> DataFrame:
    """``texts`` over all cores.  JSON is small to store and long to parse, so a table of few files has too few tasks."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts if texts.rdd.getNumPartitions() >= cores else texts.repartition(cores)


def line_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 lines of each catalogue response, by position."""
    return normalize.line_catalog(_responses(spark, root))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and stop-list request addresses of the polled lines."""
    return fetch.request_urls(normalize.line_catalog(_responses(spark, root)))


def _published(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Publish ``messages`` to their topics and read back what was published."""
    topics = Topics(spark, run_dir(spark, "topics"))
    topics.publish(messages, 0, producer.PLACE)
    return topics.read(producer.FURTHER_DDL)


def ingest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Publish the arrivals of all captured responses; each message's place and 26 fields."""
    sent = _published(spark, producer.arrival_feed(_responses(spark, root)))
    return sent.select("response_id", "pos", normalize.message_fields(F.col("value"), schemas.ARRIVALS_TOPIC).alias("m")).select(
        "response_id", "pos", "m.*")


def ingest_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish the statuses of all captured responses; each message's place and 7 fields."""
    sent = _published(spark, producer.status_feed(_responses(spark, root)))
    fields = normalize.message_fields(F.col("value"), schemas.STATUS_TOPIC).alias("m")
    return sent.select("response_id", F.col("pos").alias("line_pos"), "status_pos", fields).select(
        "response_id", "line_pos", "status_pos", "m.*")


def ingest_stop_points(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stops of every capture, first listing kept; each message's capture and 5 fields."""
    sent = _published(spark, producer.stop_feed(_responses(spark, root)))
    return sent.select("poll_id", normalize.message_fields(F.col("value"), schemas.STOPS_TOPIC).alias("m")).select("poll_id", "m.*")


def ingest_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Publish every message of the captured responses to its topic; the messages as published."""
    return _published(spark, producer.feeds(_responses(spark, root))).select("topic", "value")


def capture_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The times in which a line or the status feed gave no usable answer."""
    return service.capture_gaps(_responses(spark, root))


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """The captured responses that yield nothing, with the reason."""
    return normalize.rejected_responses(_responses(spark, root))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and poll."""
    return producer.batch_counts(producer.published_messages(_responses(spark, root)))


def decode_arrival_messages(spark: SparkSession, root: str) -> DataFrame:
    """Arrival messages decoded back into their 26 fields, instants as text."""
    prepare(spark)
    return normalize.decode_arrival_messages(_dealt_out(read_table(spark, root, "feed_messages")))


# --- landing and loading --------------------------------------------------------

def _lake(spark: SparkSession, root: str, feeds: tuple[str, ...] = ()):
    """A fresh lake with every feed message of ``root`` landed and ``feeds`` loaded."""
    prepare(spark)
    lake = Lake(spark, run_dir(spark, "lake"))
    lake.land(stream_table(spark, root, "feed_messages"))
    for feed in feeds:
        lake.load(feed)
    return lake


def land_messages(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed message as NDJSON and read the landed records back."""
    return _lake(spark, root).landed().select("topic", "msg_partition", "msg_offset", "value")


def load_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed messages and load the arrivals history from them."""
    return _lake(spark, root, ("arrivals",)).raw("arrivals")


def load_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed messages and load the line-status snapshot from them."""
    return _lake(spark, root, ("line_status",)).raw("line_status")


def load_stop_points(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed messages and load the stop snapshot from them."""
    return _lake(spark, root, ("stop_points",)).raw("stop_points")


def load_tested_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Test every landed arrivals file, load those that pass and hold back the others; a row a file."""
    prepare(spark)
    return TestedLoads(spark, run_dir(spark, "tested")).load(read_table(spark, root, "feed_messages"))


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Append the loaded arrivals to a history stored by landing date, merge its small files; rows and files of each date."""
    prepare(spark)
    feed = loads.FEEDS["arrivals"]
    rows = loads.validate(read_table(spark, root, "feed_messages"), feed).where(F.col("outcome") == loads.LOADED)
    rows = rows.select(*[n for n, _ in feed.fields], "msg_partition", "msg_offset", F.to_date("landed_at").alias("ingest_date"))
    history = DatedTable(spark, run_dir(spark, "history"), rows.schema)
    # A partition of the topic at a time, as its consumers deliver them.
    for partition, in rows.select("msg_partition").distinct().orderBy("msg_partition").collect():
        history.append(rows.where(F.col("msg_partition").eqNullSafe(F.lit(partition))))
    before = history.files()
    history.compact()
    after = history.files()
    files = [(date, n, after[date]) for date, n in before.items()]
    counts = history.read().groupBy("ingest_date").agg(F.count("*").alias("num_rows"), F.countDistinct("id").alias("num_predictions"))
    by_date = spark.createDataFrame(files, "date string, files_before bigint, files_after bigint")
    return counts.join(F.broadcast(by_date), F.col("ingest_date").cast("string") == F.col("date")).drop("date")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages that fail their feed's fixed schema."""
    prepare(spark)
    return loads.quarantined_messages(_dealt_out(read_table(spark, root, "feed_messages"))).select(
        "topic", "msg_partition", "msg_offset", "value", "landed_at"
    )


def scheduled_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed messages, run the three loads once and count loaded and quarantined rows."""
    return _lake(spark, root).scheduled_load()


def retire_loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Land and load the feed messages, then list the landed files and whether they are retired."""
    lake = _lake(spark, root)
    lake.scheduled_load()
    return lake.retired_files()


def retain_recent_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages younger than 90 days at the newest landing."""
    prepare(spark)
    return retain_recent(read_table(spark, root, "feed_messages"))


def lake_models(lake, order: tuple[str, str] = ("msg_partition", "msg_offset")) -> Models:
    """Models over the raw tables a lake's loads maintain.  A record's ``order`` stands in
    for ``ingest_seq``."""
    def raw(feed: str) -> DataFrame:
        return lake.raw(feed).withColumn("ingest_seq", F.struct(*order))

    return Models(raw("arrivals"), raw("line_status"), raw("stop_points"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land, load, build every model and run every data test; count each model's rows."""
    lake = _lake(spark, root)
    lake.scheduled_load()
    return _build_models(spark, lake_models(lake), f"{lake.root}/warehouse", tests=data_tests.ALL_TESTS)


def replay_captures(spark: SparkSession, root: str) -> DataFrame:
    """Publish, land and load all captured responses, build and test the models; rows at every stage.

    Returns ``(stage, name, rows)``.  All steps work on what the step before has stored, in a
    lake of their own, so equal captures give equal counts.
    """
    lake = Lake(spark, run_dir(spark, "replay"))
    topics = Topics(spark, f"{lake.root}/topics")
    topics.publish(producer.feeds(_responses(spark, root)), 0, producer.PLACE)
    published = {r["topic"]: r["total"] for r in topics.totals().collect()}
    lake.land(topics.stream())
    rows = [("published", feed.name, published.get(feed.topic, 0)) for feed in loads.FEEDS.values()]
    for feed, loaded, quarantined in lake.scheduled_load().collect():
        rows += [("loaded", feed, loaded), ("quarantined", feed, quarantined)]
    # Topics deal their messages over the partitions in turn, so this is the order of the captures.
    models = lake_models(lake, ("msg_offset", "msg_partition"))
    built = _build_models(spark, models, f"{lake.root}/warehouse", tests=data_tests.ALL_TESTS)
    rows += [("model", name, count) for name, count in built.collect()]
    return spark.createDataFrame(rows, "stage string, name string, rows bigint")


def republish_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored raw tables again, rebuild them from the messages and compare; the messages as published.

    The rows that differ are stored next to the rebuilt tables, below ``differences``.
    """
    prepare(spark)
    tables = {feed: read_table(spark, root, name) for feed, name in rebuild.RAW_TABLES.items()}
    lake = Lake(spark, run_dir(spark, "rebuild"))
    topics = Topics(spark, f"{lake.root}/topics")
    topics.publish(rebuild.history_messages(tables), 0, ["ingest_seq"])
    lake.land(topics.stream())
    lake.scheduled_load()
    for feed, stored in tables.items():
        rebuild.differences(stored, lake.raw(feed), loads.FEEDS[feed].fields).write.parquet(f"{lake.root}/differences/{feed}")
    return topics.read("ingest_seq bigint").select("topic", "ingest_seq", "value")


def full_refresh_sql() -> str:
    """Reference SQL of :func:`full_refresh`: model counts over the loaded tables,
    with the landing order (msg_partition, msg_offset) as the load order."""
    raw = {"arrivals_raw": "arrivals", "line_status_raw": "line_status", "stop_points_raw": "stop_points"}
    ctes = ",\n".join(
        f"{table} AS (SELECT *, struct_pack(msg_partition := msg_partition, msg_offset := msg_offset) AS ingest_seq "
        f"FROM ({loads.loaded_sql(loads.FEEDS[feed])}))"
        for table, feed in raw.items()
    )
    return model_counts_sql(ctes)
