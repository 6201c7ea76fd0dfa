"""Tables that are replaced as a whole or merged by key, after empty and stopped writes."""

import pytest

from busflow.plans import merge
from busflow.session import run_dir
from busflow.sources.tables import read_current, write_replacing


def test_replacing_by_nothing_and_unfinished_builds(spark):
    path = run_dir(spark, "test-replaced")
    write_replacing(spark.range(3), path)
    assert read_current(spark, path).count() == 3
    write_replacing(spark.range(0), path)
    assert read_current(spark, path).count() == 0 and read_current(spark, path).columns == ["id"]
    spark.range(5).write.parquet(f"{path}/build=9000000000000000")  # stopped before it was listed
    assert read_current(spark, path).count() == 0


def test_stopped_merge_can_be_run_again(spark, monkeypatch):
    store = merge.KeyedStore(
        spark, run_dir(spark, "test-merged"), "id", lambda: [merge.F.col("n")], "max", lambda batch: batch, buckets=4)
    first = spark.createDataFrame([(i, 1) for i in range(20)], "id long, n int")
    second = spark.createDataFrame([(i, 2) for i in range(10, 30)], "id long, n int")
    store.merge(first)
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.merge(second)
    assert {r.n for r in store.current().collect()} == {1}
    store.merge(second)
    assert sorted((r.id, r.n) for r in store.current().collect()) == [(i, 1 if i < 10 else 2) for i in range(30)]
