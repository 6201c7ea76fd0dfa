"""The model rules on small hand-built tables, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from busflow import schemas
from busflow.operators import quality
from busflow.plans import reports, staging
from busflow.plans.pipeline import Models

T = dt.datetime(2026, 9, 1, 10, 0, 0)


def arrival(spark_rows_spec):
    names = schemas.ARRIVALS_RAW.fieldNames()
    out = []
    for spec in spark_rows_spec:
        row = dict.fromkeys(names)
        row.update(operationType=1, vehicleId="V1", naptanId="S1", stationName="Stop One", lineId="L1",
                   lineName="L1", platformName="A", direction="inbound", bearing="0", tripId="t",
                   baseVersion="v", destinationNaptanId="D", destinationName="Dest", timeToStation=60,
                   currentLocation="", towards="", modeName="bus")
        row.update(spec)
        out.append(tuple(row[n] for n in names))
    return out


def status_rows(specs):
    names = schemas.LINE_STATUS_RAW.fieldNames()
    out = []
    for spec in specs:
        row = dict.fromkeys(names)
        row.update(name="L1", modeName="bus", statusSeverity=10, statusSeverityDescription="Good Service",
                   reason="No disruptions")
        row.update(spec)
        out.append(tuple(row[n] for n in names))
    return out


def stop_rows(specs):
    names = schemas.STOP_POINTS_RAW.fieldNames()
    return [tuple({**dict.fromkeys(names), "placeType": "StopPoint", **s}[n] for n in names) for s in specs]


def models(spark, arrivals, statuses, stops):
    return Models(
        spark.createDataFrame(arrival(arrivals), schemas.ARRIVALS_RAW),
        spark.createDataFrame(status_rows(statuses), schemas.LINE_STATUS_RAW),
        spark.createDataFrame(stop_rows(stops), schemas.STOP_POINTS_RAW),
    )


def test_earliest_reading_null_first_and_null_ids_one_group(spark):
    m = models(spark, [
        dict(id="a", timing_read=T + dt.timedelta(minutes=5), ingest_seq=1, platformName=None),
        dict(id="a", timing_read=T, ingest_seq=2, platformName=None),
        dict(id="b", timing_read=T, ingest_seq=3),
        dict(id="b", timing_read=None, ingest_seq=4, platformName=""),
        dict(id=None, timing_read=T, ingest_seq=5),
        dict(id=None, timing_read=T, ingest_seq=6),
    ], [], [])
    got = {r.trip_id: r for r in m.stg_arrivals.collect()}
    assert set(got) == {"a", "b", None}
    assert got["a"].timing_read == T and got["a"].platform_name == "other"
    assert got["b"].timing_read is None and got["b"].platform_name == ""
    assert quality.check_not_null(m.stg_arrivals, "trip_id").count() == 1


def test_latest_status_ties_go_to_highest_load_order(spark):
    m = models(spark, [], [
        dict(id="L1", created=T - dt.timedelta(hours=1), ingest_seq=1),
        dict(id="L1", created=T, statusSeverity=6, ingest_seq=2),
        dict(id="L1", created=None, ingest_seq=3),
        dict(id="L2", created=T, statusSeverity=5, ingest_seq=4),
        dict(id="L2", created=T, statusSeverity=9, ingest_seq=5),
    ], [])
    got = {r.line_id: r.status_severity for r in m.stg_line_status.collect()}
    assert got == {"L1": 6, "L2": 9}


def test_joins_follow_current_status_and_known_stops(spark):
    m = models(spark, [
        dict(id="a", lineId="L1", naptanId="S1", timing_read=T, ingest_seq=1),
        dict(id="b", lineId="L9", naptanId="S1", timing_read=T, ingest_seq=2),
        dict(id="c", lineId="L1", naptanId="S404", timing_read=T, ingest_seq=3),
    ], [dict(id="L1", created=T, ingest_seq=1)],
        [dict(naptanId="S1", commonName="Stop one", lat=51.0, lon=0.1, ingest_seq=1)])
    assert sorted(r.trip_id for r in m.int_arrivals_enriched.collect()) == ["a"]
    assert sorted(r.trip_id for r in m.fct_arrivals.collect()) == ["a", "c"]
    health = m.int_line_health.collect()
    assert len(health) == 3 and sorted((r.line_id or "") for r in health) == ["", "L1", "L1"]


def test_delay_report_uses_current_severity_and_grain(spark):
    m = models(spark, [
        dict(id="a", lineId="L1", timing_read=T, ingest_seq=1),
        dict(id="b", lineId="L2", timing_read=T, ingest_seq=2),
    ], [
        dict(id="L1", created=T - dt.timedelta(hours=2), statusSeverity=0, ingest_seq=1),
        dict(id="L1", created=T, statusSeverity=10, ingest_seq=2),
        dict(id="L2", created=T + dt.timedelta(minutes=30), statusSeverity=0, ingest_seq=3),
    ], [])
    assert [(r.line_id, r.delay_hour) for r in m.line_delays.collect()] == [("L2", dt.datetime(2026, 9, 1))]
    hourly = reports.line_delays(m.int_line_health, grain="hour").collect()
    assert [(r.line_id, r.delay_hour) for r in hourly] == [("L2", dt.datetime(2026, 9, 1, 10))]


def test_minutes_truncate_toward_zero(spark):
    start, end = dt.datetime(2026, 9, 1, 0, 0, 50), dt.datetime(2026, 9, 1, 0, 2, 10)
    m = models(spark, [
        dict(id="a", timing_source=start, expectedArrival=end, timing_read=T, ingest_seq=1),
        dict(id="b", timing_source=end, expectedArrival=start, timing_read=T, ingest_seq=2),
        dict(id="c", timing_source=None, expectedArrival=end, timing_read=T, ingest_seq=3),
    ], [dict(id="L1", created=T, ingest_seq=1)], [])
    got = {r.trip_id: r.avg_time_to_station for r in reports.average_wait(m.fct_arrivals).collect()}
    assert got == {"a": 1.0, "b": -1.0, "c": None}


def test_top_k_breaks_ties_by_lower_name(spark):
    rows = [dict(id=f"p{i}", stationName=f"Station {chr(ord('K') - i)}", timing_read=T, ingest_seq=i) for i in range(11)]
    m = models(spark, rows, [dict(id="L1", created=T, ingest_seq=1)], [])
    names = [r.station_name for r in m.busiest_stations.collect()]
    assert names == sorted(f"Station {chr(ord('K') - i)}" for i in range(11))[:10]


def test_line_with_two_names_fails_uniqueness(spark):
    m = models(spark, [
        dict(id="a", lineId="L1", lineName="L1", timing_read=T, ingest_seq=1),
        dict(id="b", lineId="L1", lineName="L1 ", timing_read=T, ingest_seq=2),
    ], [dict(id="L1", created=T, ingest_seq=1)], [dict(naptanId="S1", commonName="x", ingest_seq=1)])
    assert m.dim_lines.count() == 2
    assert [(r.value, r.n) for r in quality.check_unique(m.dim_lines, "line_id").collect()] == [("L1", 2)]


def test_accepted_values_report_only_disallowed_non_null(spark):
    m = models(spark, [
        dict(id="a", direction="inbound", timing_read=T, ingest_seq=1),
        dict(id="b", direction="", timing_read=T, ingest_seq=2),
        dict(id="c", direction=None, timing_read=T, ingest_seq=3),
        dict(id="d", direction="Inbound", timing_read=T, ingest_seq=4),
    ], [], [])
    got = sorted((r.value, r.n) for r in quality.check_accepted_values(m.stg_arrivals, "direction", ["inbound", "outbound"]).collect())
    assert got == [("", 1), ("Inbound", 1)]


def test_freshness_levels(spark):
    as_of = dt.datetime(2026, 12, 10)
    frames = {
        f"s{d}": (spark.createDataFrame([(as_of - dt.timedelta(days=d),)], "t timestamp"), "t") for d in (1, 2, 3, 6)
    }
    frames["empty"] = (spark.createDataFrame([(None,)], "t timestamp"), "t")
    got = {r.source: (r.status, r.age_seconds) for r in quality.check_freshness(frames, F.lit(as_of)).collect()}
    assert got["s1"] == ("pass", 86400) and got["s2"] == ("pass", 2 * 86400)
    assert got["s3"][0] == "warn" and got["s6"][0] == "error" and got["empty"] == ("error", None)


def test_freshness_limits_hold_within_a_second(spark):
    as_of, half = dt.datetime(2026, 12, 10), dt.timedelta(milliseconds=500)
    ages = {"two": dt.timedelta(days=2) + half, "five": dt.timedelta(days=5) + half, "almost": dt.timedelta(days=5) - half}
    frames = {name: (spark.createDataFrame([(as_of - age,)], "t timestamp"), "t") for name, age in ages.items()}
    got = {r.source: (r.status, r.age_seconds) for r in quality.check_freshness(frames, F.lit(as_of)).collect()}
    assert got == {"two": ("warn", 2 * 86400), "five": ("error", 5 * 86400), "almost": ("warn", 5 * 86400 - 1)}


def test_contract_refuses_wrong_types(spark):
    import pytest

    bad = spark.createDataFrame([("a", 1.5)], "station_name string, num_arrivals double")
    with pytest.raises(quality.ContractError):
        quality.enforce_contract("busiest_stations", bad)


def test_staging_is_idempotent_and_partition_free(spark, data_dir):
    raw = spark.read.schema(schemas.ARRIVALS_RAW).parquet(f"{data_dir}/odd/arrivals_raw.parquet")
    once = staging.stage_arrivals(raw)
    shuffled = staging.stage_arrivals(raw.repartition(7, "ingest_seq"))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_average_delay_follows_first_to_last_reading(spark):
    m = models(spark, [
        dict(id="a", lineId="L1", timing_read=T, expectedArrival=T + dt.timedelta(minutes=5), ingest_seq=1),
        dict(id="a", lineId="L1", timing_read=T + dt.timedelta(minutes=2), expectedArrival=T + dt.timedelta(minutes=7), ingest_seq=2),
        dict(id="b", lineId="L1", timing_read=T, expectedArrival=T + dt.timedelta(minutes=3), ingest_seq=3),
        dict(id="c", lineId="L9", timing_read=T, expectedArrival=T, ingest_seq=4),
        dict(id=None, lineId="L1", timing_read=T, expectedArrival=T, ingest_seq=5),
    ], [dict(id="L1", created=T, statusSeverity=6, ingest_seq=1)], [])
    rows = reports.average_delay_per_line(m.arrivals_raw, m.stg_line_status).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.line_id, r.num_predictions, r.num_reread, r.avg_delay_seconds, r.max_delay_seconds, r.status_severity) == (
        "L1", 2, 1, 60.0, 120.0, 6)


def test_congestion_index_is_relative_to_the_mean_stop(spark):
    m = models(spark, [
        dict(id="a", naptanId="S1", lineId="L1", timing_read=T, ingest_seq=1),
        dict(id="b", naptanId="S1", lineId="L2", timing_read=T, ingest_seq=2),
        dict(id="c", naptanId="S1", lineId="L1", timing_read=T, ingest_seq=3),
        dict(id="d", naptanId="S2", lineId="L1", timing_read=T, ingest_seq=4),
    ], [dict(id="L1", created=T, ingest_seq=1), dict(id="L2", created=T, statusSeverity=5, ingest_seq=2)],
        [dict(naptanId="S1", commonName="One", ingest_seq=1), dict(naptanId="S2", commonName="Two", ingest_seq=2)])
    got = {r.naptan_id: r for r in reports.station_congestion_index(m.int_arrivals_enriched).collect()}
    assert got["S1"].num_arrivals == 3 and got["S1"].num_lines == 2
    assert got["S1"].congestion_index == 1.5 and got["S2"].congestion_index == 0.5
    assert abs(got["S1"].disrupted_share - 1 / 3) < 1e-9 and got["S2"].disrupted_share == 0.0
