"""Which JSON and which instants count, on messages made up for these tests."""

import pytest
from pyspark.sql import functions as F

from busflow.operators import normalize
from busflow.session import prepare


def test_a_repeated_key_keeps_its_last_value(spark):
    prepare(spark)
    parsed = F.try_parse_json(F.lit('[{"a": 1, "a": 2}]'))
    assert spark.range(1).select(F.try_variant_get(parsed, "$[0].a", "int")).first()[0] == 2


def _ingested(spark, body):
    """The arrivals ingested from one response made up for the test."""
    prepare(spark)
    return normalize.ingest_arrivals(spark.createDataFrame([(1, "arrivals", body)], "response_id int, feed string, body string"))


@pytest.mark.parametrize("body", [
    '[{"id":"z"}] trailing', '[{"id":"z"}], [1]', '[{"id":"z"}]]', '[{"id":"z"}', "", "  ", '[{"id":"z"}],0] x'])
def test_a_body_is_exactly_one_value(spark, body):
    assert _ingested(spark, body).count() == 0


def test_text_fields_keep_the_text_of_numbers(spark):
    body = ' [{"id": 7, "bearing": 10.0, "towards": 1.50, "lineName": 1e3, "stationName": "a \\"bearing\\": 2.0, b", "timeToStation": 95.7}] '
    row = _ingested(spark, body).first()
    assert (row.id, row.bearing, row.towards, row.lineName) == ("7", "10.0", "1.50", "1e3")
    assert row.stationName == 'a "bearing": 2.0, b' and row.timeToStation == 95


def _large(spark, body):
    """Arrivals of a large response made up in Spark."""
    prepare(spark)
    return normalize.ingest_arrivals(spark.range(1).selectExpr("id response_id", "'arrivals' feed", f"{body} body"))


def test_large_responses_are_read_in_full(spark):
    rows = """array_join(transform(sequence(1, 18000), i -> concat('{"id":"', i, '","towards":"', repeat('x', 1000), '"}')), ',')"""
    many = f"concat('[', {rows}, ']')"
    assert _large(spark, many).selectExpr("count(distinct id)").first()[0] == 18_000
    assert _large(spark, f"concat({many}, ' x')").count() == 0


def test_a_long_text_does_not_void_its_response(spark):
    body = """concat('[{"id":"a","towards":"', repeat('x', 21000000), '"},{"id":"b"}]')"""
    assert sorted(r.n for r in _large(spark, body).selectExpr("length(towards) n").collect()) == [0, 21_000_000]


def test_only_bodies_with_decimal_numbers_are_searched_for_them(spark):
    bodies = ['{"read":"2026-08-08T10:15:30.123Z"}', '{"towards":1.50}', '{"towards" : -2e3}', '{"n":15}']
    found = spark.createDataFrame([(b,) for b in bodies], "body string").where(F.col("body").rlike(normalize._DECIMAL)).collect()
    assert [r["body"] for r in found] == bodies[1:3]
