"""Ingest of captured responses: the Spark jobs against a plain-Python version of
the same rules over the real tables, and hand-built edge cases."""

import json
from collections import Counter

import pytest

from busflow import jobs
from busflow.operators import normalize
from busflow.plans import producer
from tests import reference_ingest as ref
from tests.support import _norm, assert_same, spark_rows


def _responses(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/api_responses.parquet").collect()]


def _counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["ingest_arrivals", "ingest_line_status", "ingest_stop_points", "line_catalog"])
def test_ingest_matches_python(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    expected = _counter(getattr(ref, name)(_responses(spark, root)))
    assert_same(spark_rows(getattr(jobs, name)(spark, root)), expected)


def _make(spark, rows):
    schema = "response_id long, feed string, line_id string, poll_id long, status_code int, fetched_at timestamp, body string"
    return spark.createDataFrame(rows, schema)


def test_arrival_bodies(spark):
    import datetime as dt

    t = dt.datetime(2026, 9, 1)
    df = _make(spark, [
        (1, "arrivals", "a", 1, 429, t, '{"message":"busy"}'),
        (2, "arrivals", "a", 1, 200, t, "[]"),
        (3, "arrivals", "a", 1, 200, t, '[{"id":"a"'),
        (4, "arrivals", "a", 1, 200, t, '[{"id":"a"},7,null,{"id":"b","extra":1}]'),
        (5, "arrivals", "a", 1, 200, t, '[{"id":"c","timeToStation":10.9,"operationType":"2","timing":{"read":"x"}}]'),
    ])
    rows = {(r.response_id, r.pos): r for r in normalize.ingest_arrivals(df).collect()}
    assert set(rows) == {(4, 0), (4, 3), (5, 0)}
    a = rows[(4, 0)]
    assert a.id == "a" and a.operationType == 0 and a.timeToStation == 0 and a.vehicleId == "" and a.timing_read == ""
    c = rows[(5, 0)]
    assert c.timeToStation == 10 and c.operationType == 2 and c.timing_read == "x" and c.timing_source == ""
    assert len(normalize.ingest_arrivals(df).columns) == 28


def test_status_bodies(spark):
    import datetime as dt

    t = dt.datetime(2026, 9, 1)
    body = json.dumps([
        {"id": "A", "name": "A", "lineStatuses": []},
        {"id": "B", "name": "B", "created": "2026-09-01T00:00:00Z",
         "lineStatuses": [{"statusSeverity": 10}, None, {"statusSeverity": 6, "reason": "works"}]},
        {"id": "C", "lineStatuses": [{"statusSeverity": 0}]},
    ])
    lone = json.dumps({"id": 7, "lineStatuses": [{"statusSeverity": 9}]})
    df = _make(spark, [(1, "line_status", None, 1, 200, t, body), (2, "line_status", None, 1, 200, t, lone),
                       (3, "line_status", None, 1, 503, t, '{"message":"down"}')])
    got = sorted((r.response_id, r.line_pos, r.status_pos, r.id, r.statusSeverity, r.reason)
                 for r in normalize.ingest_line_status(df).collect())
    assert got == [
        (1, 1, 0, "B", 10, "No disruptions"), (1, 1, 2, "B", 6, "works"),
        (1, 2, 0, "C", 0, "No disruptions"), (2, 0, 0, "7", 9, "No disruptions"),
    ]


def test_stop_first_listing_wins(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 9, 1, 0, 0, 0), dt.datetime(2026, 9, 1, 0, 0, 1)
    df = _make(spark, [
        (2, "stop_points", "l2", 9, 200, t1, '[{"naptanId":"S1","commonName":"Later"}]'),
        (1, "stop_points", "l1", 9, 200, t0, '[{"naptanId":"S1","commonName":"First","lat":51,"lon":0.5}]'),
        (3, "stop_points", "l3", 9, 500, t0, '[{"naptanId":"S2","commonName":"Failed"}]'),
    ])
    got = [tuple(r) for r in normalize.ingest_stop_points(df).collect()]
    assert got == [(9, "S1", "First", 51.0, 0.5, None)]


def test_catalog_keeps_first_hundred_by_position(spark):
    import datetime as dt

    lines = [{"id": f"L{200 - i}"} for i in range(101)]
    df = _make(spark, [(1, "line_catalog", None, 1, 200, dt.datetime(2026, 9, 1), json.dumps(lines))])
    got = sorted((r.pos, r.line_id) for r in normalize.line_catalog(df).collect())
    assert len(got) == 100 and got[0] == (0, "L200") and got[-1] == (99, "L101")


def test_messages_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    responses = spark.read.parquet(f"{root}/api_responses.parquet")
    msgs = producer.all_feeds(responses)
    decoded = Counter()
    for r in msgs.collect():
        decoded[(r.topic, json.dumps(json.loads(r.value), sort_keys=True))] += 1
    rows = _responses(spark, root)
    expected = Counter()
    for row in ref.ingest_arrivals(rows):
        expected[("arrivals-feed", json.dumps(dict(zip(ref.schemas.ARRIVAL_NAMES, row[2:])), sort_keys=True))] += 1
    for row in ref.ingest_line_status(rows):
        expected[("line-status-feed", json.dumps(dict(zip(ref.schemas.STATUS_NAMES, row[3:])), sort_keys=True))] += 1
    for row in ref.ingest_stop_points(rows):
        expected[("stop-points-feed", json.dumps(dict(zip(ref.schemas.STOP_NAMES, row[1:])), sort_keys=True))] += 1
    assert decoded == expected
    counts = producer.batch_counts(producer.published_messages(responses))
    per_topic = {r.topic: r.total for r in counts.groupBy("topic").agg({"n": "sum"}).withColumnRenamed("sum(n)", "total").collect()}
    assert per_topic == dict(Counter(t for t, _ in expected.elements()))


def test_decode_rejects_non_integers(spark):
    df = spark.createDataFrame([
        ("arrivals-feed", 0, 1, '{"id":"a","timeToStation":7,"timestamp":"2026-01-01T00:00:00Z"}'),
        ("arrivals-feed", 0, 2, '{"id":"b","timeToStation":10.0}'),
        ("arrivals-feed", 0, 3, '{"id":"c","timeToStation":"7"}'),
        ("arrivals-feed", 0, 4, '{"id":"d"'),
        ("arrivals-feed", 0, 5, '[1]'),
        ("line-status-feed", 0, 6, '{"id":"x"}'),
    ], "topic string, msg_partition int, msg_offset long, value string")
    got = [(r.msg_offset, r.id, r.timeToStation, r.timestamp) for r in normalize.decode_arrival_messages(df).collect()]
    assert got == [(1, "a", 7, "2026-01-01T00:00:00Z")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("line_catalog", normalize.LINE_CATALOG_SQL),
    ("ingest_arrivals", normalize.INGEST_ARRIVALS_SQL),
    ("ingest_line_status", normalize.INGEST_LINE_STATUS_SQL),
    ("ingest_stop_points", normalize.INGEST_STOP_POINTS_SQL),
    ("batch_counts", normalize.BATCH_COUNTS_SQL),
    ("rejected_responses", normalize.REJECTED_RESPONSES_SQL),
])
def test_ingest_matches_sql(spark, data_dir, scale, name, sql):
    from tests.support import duckdb_rows

    root = f"{data_dir}/{scale}"
    assert_same(spark_rows(getattr(jobs, name)(spark, root)), duckdb_rows(sql, root))


def test_request_urls_match_sql(spark, data_dir):
    from busflow.sources import fetch
    from tests.support import duckdb_rows

    root = f"{data_dir}/sf0.01"
    expected = duckdb_rows(fetch.request_urls_sql(normalize.LINE_CATALOG_SQL), root)
    assert_same(spark_rows(jobs.request_urls(spark, root)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_sql(spark, data_dir, scale):
    from tests.support import duckdb_rows

    root = f"{data_dir}/{scale}"
    assert_same(spark_rows(jobs.decode_arrival_messages(spark, root)),
                duckdb_rows(normalize.DECODE_ARRIVAL_MESSAGES_SQL, root))
