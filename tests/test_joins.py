"""Dimension sides are broadcast only when a row count proves them small."""

from busflow.operators.joins import fits_broadcast, sized


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_row_limit(spark):
    dim = spark.range(10).withColumnRenamed("id", "k")
    assert fits_broadcast(dim, 10) and not fits_broadcast(dim, 9)
    assert _hinted(sized(dim, 10))
    assert not _hinted(sized(dim, 9))
    fact = spark.range(100).selectExpr("id % 10 AS k")
    assert fact.join(sized(dim, 9), "k").count() == 100
