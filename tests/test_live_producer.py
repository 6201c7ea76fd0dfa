"""The live producer against failing requests and stops; answers are made up for these tests."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from busflow import schemas
from busflow.plans import live, producer

ANSWERS = [  # poll, feed, line, body
    (0, "arrivals", "k1", [{"id": "a"}, {"id": "b"}]), (0, "arrivals", "k2", [{"id": "c"}]),
    (0, "stop_points", "k1", [{"naptanId": "S1", "commonName": "first"}]),
    (0, "stop_points", "k2", [{"naptanId": "S1", "commonName": "second"}, {"naptanId": "S2"}]),
    (0, "line_status", None, [{"id": "k1", "lineStatuses": [{"statusSeverity": 10}]}]),
    (1, "arrivals", "k1", [{"id": "a"}]), (1, "arrivals", "k2", {"message": "made-up error object"}),
]


@pytest.fixture
def upstream(spark):
    rows = [(i, feed, line, poll, 200, json.dumps(body)) for i, (poll, feed, line, body) in enumerate(ANSWERS)]
    return spark.createDataFrame(rows, "response_id long, feed string, line_id string, poll_id long, status_code int, body string").withColumn(
        "fetched_at", F.timestamp_seconds("response_id"))


class Service:
    """Answers requests from a table; the given response ids fail for a number of times."""

    def __init__(self, upstream, failures):
        self.upstream, self.failures, self.sent = upstream, failures, Counter()

    def __call__(self, requests):
        ids = [r["response_id"] for r in requests.collect()]
        self.sent.update(ids)
        failing = [i for i in ids if self.sent[i] <= self.failures.get(i, 0)]
        error = F.when(F.col("response_id").isin(failing), "made-up failure")
        return requests.join(self.upstream.drop("feed", "line_id", "poll_id"), "response_id").withColumn("error", error)


def requests_of(upstream):
    ask = lambda n: upstream.where(F.col("poll_id") == n).select("response_id", "feed", "line_id", "poll_id", F.lit("").alias("url"))
    return lambda n: ask(n) if n < 2 else None


def content(topics):
    rows = topics.read(producer.FURTHER_DDL).collect()
    numbers = Counter((r["topic"], r["msg_partition"], r["msg_offset"]) for r in rows)
    assert max(numbers.values()) == 1
    return Counter((r["topic"], r["poll_id"], r["value"]) for r in rows)


def expected(upstream):
    return Counter((r["topic"], r["poll_id"], r["value"]) for r in producer.published_messages(upstream).collect())


def test_requests_go_to_the_service(spark, tmp_path):
    folder = tmp_path / "Line" / "k1"
    folder.mkdir(parents=True)
    (folder / "Arrivals").write_text('[{"id":"a"}]')
    lines = spark.createDataFrame([("k1",), ("k2",), ("k1",)], "line_id string")
    requests = live.poll_requests(lines, 3, f"file://{tmp_path}", with_stops=True)
    found = {(r["feed"], r["line_id"]): (r["poll_id"], r["body"], r["error"] is None) for r in live.send_requests(requests).collect()}
    assert len(found) == 5 and found["arrivals", "k1"] == (3, '[{"id":"a"}]', True)
    assert not found["arrivals", "k2"][2] and not found["line_status", None][2]
