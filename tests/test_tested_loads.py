"""Loads that test each file first, on messages made up for these tests."""

import datetime as dt
import json

import pytest

from busflow.plans import tested
from busflow.session import run_dir

MESSAGES = "topic string, msg_partition int, msg_offset long, value string, landed_at timestamp, object_path string"


def message(n, path, **fields):
    value = fields.pop("value", None) or json.dumps({"id": f"p{n}", "direction": "inbound", "modeName": "bus"} | fields)
    return "arrivals-feed", 0, n, value, dt.datetime(2026, 9, 1), path


def numbers(rows):
    return sorted(r["msg_offset"] for r in rows.collect())


def test_a_bad_file_is_held_whole_and_stops_no_other(spark):
    into = tested.TestedLoads(spark, run_dir(spark, "test-tested"))
    assert into.history().count() == into.held().count() == into.quarantine().count() == 0
    rows = [message(0, "good"), message(1, "good", direction=None), message(2, "good", value="broken"),
            message(3, "bad"), message(4, "bad", direction="", id=None), message(5, "bad", value="[1]"), message(6, "mode", modeName="bus ")]
    found = {r["object_path"]: tuple(r)[1:] for r in into.load(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert found == {"good": (3, 1, 0, 0, 0, "loaded"), "bad": (3, 1, 1, 1, 0, "held"), "mode": (1, 0, 0, 0, 1, "held")}
    assert numbers(into.history()) == [0, 1] and numbers(into.held()) == [3, 4, 5, 6] and numbers(into.quarantine()) == [2, 5]
    assert {r["msg_offset"]: r["value"] for r in into.held().collect()}[4] == rows[4][3]
    # The bad file is repaired; what was loaded isn't loaded again.
    repaired = rows[:3] + [message(3, "bad"), message(4, "bad")]
    assert [r["status"] for r in into.load(spark.createDataFrame(repaired, MESSAGES)).collect()] == ["loaded"]
    assert numbers(into.history()) == [0, 1, 3, 4]
    assert into.load(spark.createDataFrame(repaired, MESSAGES)).collect() == []
    assert numbers(into.held()) == [6]
    # A held file that lands unchanged is held once.
    into.load(spark.createDataFrame(rows[6:], MESSAGES))
    assert numbers(into.held()) == [6]
