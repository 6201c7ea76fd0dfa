"""Tables stored by date: appends, merges and readers that overlap them, on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql.types import DateType, LongType, StructField, StructType

from busflow.sources.dated import DatedTable

SCHEMA = StructType([StructField("n", LongType()), StructField("day", DateType())])
DAY = dt.date(2026, 9, 1)


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "table"), SCHEMA, "day")


def rows(spark, numbers, days=2):
    return spark.createDataFrame([(n, DAY + dt.timedelta(days=n % days)) for n in numbers], SCHEMA).repartition(3)


def content(frame):
    return sorted(r["n"] for r in frame.collect())


def test_merging_changes_files_and_not_rows(spark, table):
    for first in (0, 10, 20):
        table.append(rows(spark, range(first, first + 10)))
    table.append(rows(spark, [5, 5]))
    everything = sorted([*range(30), 5, 5])
    assert content(table.read()) == everything
    before = table.files()
    assert table.compact() == ["2026-09-01", "2026-09-02"]
    assert table.files() == {"2026-09-01": 1, "2026-09-02": 1} and all(n > 1 for n in before.values())
    assert content(table.read()) == everything
    assert table.compact() == []


def test_one_date_reads_its_own_files(spark, table):
    table.append(rows(spark, range(10)))
    one = table.read(["2026-09-02"])
    assert content(one) == [1, 3, 5, 7, 9]
    assert all("day=2026-09-02" in f for f in one.inputFiles())


def test_rows_appended_during_a_merge_stay_and_readers_go_on(spark, table, monkeypatch):
    table.append(rows(spark, range(10)))
    table.append(rows(spark, range(10, 20)))
    reader, change = table.read(), table._change

    def meanwhile(added, removed):
        monkeypatch.undo()
        table.append(rows(spark, [99]))
        return change(added, removed)

    monkeypatch.setattr(table, "_change", meanwhile)
    assert table.compact()
    assert content(table.read()) == [*range(20), 99]
    assert content(reader) == list(range(20))


def test_a_stopped_merge_and_a_beaten_one_change_nothing(spark, table, monkeypatch):
    table.append(rows(spark, range(10)))
    table.append(rows(spark, range(10, 20)))
    monkeypatch.setattr(table, "_change", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact()
    monkeypatch.undo()
    assert content(table.read()) == list(range(20))
    old = table.pieces()[1]
    table.compact()
    assert not table._change([], old)
    assert content(table.read()) == list(range(20))


def test_empty_table_and_null_dates(spark, table):
    assert table.read().collect() == [] and table.compact() == []
    table.append(rows(spark, []))
    assert table.read().collect() == []
    table.append(spark.createDataFrame([(1, None), (2, DAY)], SCHEMA).repartition(2))
    table.append(spark.createDataFrame([(3, None)], SCHEMA))
    table.compact()
    assert sorted((r["n"], r["day"]) for r in table.read().collect()) == [(1, None), (2, DAY), (3, None)]
