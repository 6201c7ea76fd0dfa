"""Column functions against plain Python."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from busflow.functions.columns import default_platform, default_reason, minutes_between

instants = st.one_of(
    st.none(), st.datetimes(min_value=dt.datetime(2026, 1, 1), max_value=dt.datetime(2027, 1, 1))
)


@settings(max_examples=10, deadline=None)
@given(pairs=st.lists(st.tuples(instants, instants), min_size=1, max_size=20))
def test_minutes_between_truncates_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()]
    want = [None if a is None or b is None else math.trunc((b - a) / dt.timedelta(minutes=1)) for a, b in pairs]
    assert got == want


def test_defaults(spark):
    df = spark.createDataFrame([(None, None), ("", "x")], "p string, r string")
    assert [tuple(r) for r in df.select(default_platform(F.col("p")), default_reason(F.col("r"))).collect()] == [
        ("other", "No disruptions"), ("", "x")]
