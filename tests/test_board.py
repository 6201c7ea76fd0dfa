"""The live arrivals board: expiry, late readings and restarts, on readings made up for these tests."""

import datetime as dt

import pytest

from busflow import schemas
from busflow.plans import staging
from busflow.streaming import board, keyed

START = dt.datetime(2026, 9, 1, 12, 0)
FIELDS = "ingest_seq long, id string, naptanId string, stationName string, lineId string, destinationName string, expectedArrival timestamp, timing_read timestamp, timeToLive timestamp"


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.fixture
def feed(spark, tmp_path):
    """Streams batches of (sequence, id, read minute, minute of expiry) and returns the board after them."""
    (tmp_path / "in").mkdir()
    status = spark.createDataFrame(
        [("k1", 6, "Severe Delays", "made-up reason")], "line_id string, status_severity long, severity_description string, reason string")

    def send(*batches, **options):
        for batch in batches:
            rows = [(seq, name, "S", f"stop of {seq}", "k1" if seq % 2 else "k2", "D", at(read), at(read), at(until))
                    for seq, name, read, until in batch]
            spark.createDataFrame(rows, FIELDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            stream = spark.readStream.schema(FIELDS).parquet(str(tmp_path / "in"))
            board.follow_arrivals(stream, str(tmp_path / "log"), str(tmp_path / "ck"), state_partitions=2, **options).awaitTermination()
        found = board.live_board(spark, str(tmp_path / "log"), status).collect()
        return {r["trip_id"]: (int(r["station_name"].split()[-1]), r["status_severity"]) for r in found}

    send.log = str(tmp_path / "log")
    return send


def test_newest_reading_stays_until_it_expires(feed):
    assert feed([(1, "a", 0, 10), (2, "b", 1, 5), (3, "a", 2, 12), (3, "a", 2, 12)]) == {"a": (3, 6), "b": (2, None)}
    # The clock reaches the very instant at which b expires.
    assert feed([(4, "c", 5, 30)]) == {"a": (3, 6), "c": (4, None)}
    assert feed([(5, "d", 40, 50)]) == {"d": (5, 6)}


def test_late_readings_neither_replace_nor_revive(feed):
    feed([(1, "a", 10, 20), (2, "b", 10, 90)])
    # b's late reading is older than the newest; a's comes after it expired and would live on.
    assert feed([(3, "b", 5, 95)], [(4, "c", 30, 40)], [(5, "a", 8, 500)]) == {"b": (2, None), "c": (4, None)}


def test_ties_go_to_the_later_row_and_null_times(feed):
    assert feed([(1, "a", 1, 9), (2, "a", 1, 8), (3, "b", 1, None), (4, None, 1, 9), (5, "c", None, 9)]) == {"a": (2, None)}
    # The newest reading has no time to live.
    assert feed([(6, "a", 2, None)]) == {}


def test_expired_predictions_are_taken_off_and_forgotten(spark, feed):
    lateness = dt.timedelta(minutes=10)
    feed([(1, "a", 0, 5)], [(2, "b", 20, 60)], [(3, "b", 40, 80)], lateness=lateness)
    gone = keyed.newest(spark, feed.log, ["trip_id"]).where("trip_id = 'a'").first()
    assert gone[keyed.DELETED_COLUMN]
    # Older than the newest reading by more than the allowed lateness: left out, so nothing needs to be remembered.
    assert feed([(4, "a", 1, 999)], lateness=lateness) == {"b": (3, 6)}


def test_empty_stream(feed):
    assert feed([]) == {}


def test_many_predictions_take_little_time(spark, tmp_path):
    rows = spark.range(150_000).selectExpr(
        "id AS ingest_seq", "concat('made-up ', id) AS id", "'S' AS naptanId", "'stop' AS stationName", "'k1' AS lineId",
        "'D' AS destinationName", "timestamp'2026-09-01 12:00:00' AS expectedArrival", "timestamp'2026-09-01 12:00:00' AS timing_read",
        "timestamp'2026-09-01 12:05:00' AS timeToLive")
    rows.write.parquet(str(tmp_path / "in"))
    query = board.follow_arrivals(spark.readStream.schema(FIELDS).parquet(str(tmp_path / "in")), str(tmp_path / "log"), str(tmp_path / "ck"),
                                  state_partitions=2)
    try:
        assert query.awaitTermination(40)
    finally:
        query.stop()
    assert keyed.newest(spark, str(tmp_path / "log"), ["trip_id"], rank=board.RANK).count() == 150_000


def test_folded_changes_keep_their_rank(spark, feed, tmp_path):
    # a's older reading is logged last.
    feed([(1, "a", 10, 90)], [(2, "a", 5, 95)])
    base = str(tmp_path / "base")
    keyed.compact(spark, feed.log, ["trip_id"], base, board.RANK)
    status = spark.createDataFrame([], "line_id string, status_severity long, severity_description string, reason string")
    assert [r["station_name"] for r in board.live_board(spark, feed.log, status, base).collect()] == ["stop of 1"]
