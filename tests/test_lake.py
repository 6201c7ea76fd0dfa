"""Landing, loading, quarantine and retention."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from busflow import schemas
from tests.support import assert_same, spark_rows

MSG_SCHEMA = "topic string, msg_partition int, msg_offset long, value string, landed_at timestamp, object_path string"


def _python_ok(topic, value):
    """Plain-Python version of the load rules for one landed value."""
    try:
        v = json.loads(value)
    except ValueError:
        return False
    if not isinstance(v, dict):
        return False
    fields = {schemas.ARRIVALS_TOPIC: schemas.ARRIVAL_FIELDS, schemas.STATUS_TOPIC: schemas.STATUS_FIELDS,
              schemas.STOPS_TOPIC: schemas.STOP_FIELDS}[topic]
    for name, typ in fields:
        x = v.get(name)
        if x is None:
            continue
        if typ == schemas.L and (isinstance(x, bool) or not isinstance(x, int)):
            return False
        if typ == schemas.D and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return False
        if typ == schemas.T and isinstance(x, str) and x != "":
            try:
                dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
            except ValueError:
                return False
    return True


def test_full_refresh_matches_sql(spark, data_dir):
    from busflow import jobs
    from tests.support import duckdb_rows

    root = f"{data_dir}/odd"
    assert_same(spark_rows(jobs.full_refresh(spark, root)), duckdb_rows(jobs.full_refresh_sql(), root))
