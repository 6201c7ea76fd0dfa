"""Streams end equal to the batch models, over several micro-batches, across a
restart from the checkpoint, and when an earlier reading arrives late."""

import datetime as dt

from busflow import schemas
from busflow.plans import staging
from busflow.plans.merge import arrivals_store, line_status_store
from busflow.session import run_dir
from busflow.streaming import jobs as sjobs
from tests.support import assert_same, slices, spark_rows

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def _arrival(id_, read, seq, stop="S1", line="L1", platform="P"):
    row = {n: None for n in schemas.ARRIVALS_RAW.fieldNames()}
    row.update(id=id_, operationType=1, naptanId=stop, lineId=line, lineName=line, platformName=platform,
               direction="inbound", modeName="bus", timeToStation=60, timing_read=read, ingest_seq=seq,
               expectedArrival=T0 + dt.timedelta(minutes=5), timing_source=T0)
    return tuple(row[n] for n in schemas.ARRIVALS_RAW.fieldNames())


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_earlier_reading_replaces_kept_row_across_restart(spark):
    work = run_dir(spark, "test-late")
    src = f"{work}/src"
    first = [_arrival("a", T0 + dt.timedelta(minutes=5), 1), _arrival("b", T0, 2),
             _arrival(None, T0, 3), _arrival(None, T0, 4)]
    _write(spark, src, "part=1", first, schemas.ARRIVALS_RAW)
    sjobs.resolve_late_arrivals(_stream(spark, src, schemas.ARRIVALS_RAW), f"{work}/log", f"{work}/ck").awaitTermination()
    kept = {r.trip_id: r for r in sjobs.resolved_arrivals(spark, f"{work}/log").collect()}
    assert kept["a"].timing_read == T0 + dt.timedelta(minutes=5)
    # Later files: an earlier reading of "a", a later one of "b", a NULL reading of "b".
    second = [_arrival("a", T0, 5, platform=None), _arrival("b", T0 + dt.timedelta(minutes=1), 6)]
    third = [_arrival("b", None, 7)]
    _write(spark, src, "part=2", second, schemas.ARRIVALS_RAW)
    _write(spark, src, "part=3", third, schemas.ARRIVALS_RAW)
    # A new query on the same checkpoint resumes after the first file.
    sjobs.resolve_late_arrivals(_stream(spark, src, schemas.ARRIVALS_RAW), f"{work}/log", f"{work}/ck").awaitTermination()
    got = sjobs.resolved_arrivals(spark, f"{work}/log")
    everything = spark.read.schema(schemas.ARRIVALS_RAW).parquet(src)
    assert_same(spark_rows(got), spark_rows(staging.stage_arrivals(everything)))
    kept = {r.trip_id: r for r in got.collect()}
    assert kept["a"].timing_read == T0 and kept["a"].platform_name == "other"
    assert kept["b"].timing_read is None
    assert sum(1 for r in got.collect() if r.trip_id is None) == 1


def test_latest_status_stream_matches_batch(spark, data_dir):
    work = run_dir(spark, "test-status-stream")
    raw = spark.read.schema(schemas.LINE_STATUS_RAW).parquet(f"{data_dir}/odd/line_status_raw.parquet")
    # Newest rows first, so older statuses arrive late and must not win.
    for i, part in enumerate(reversed(slices(raw, "ingest_seq", 3))):
        part.coalesce(1).write.parquet(f"{work}/src/part={i}")
    sjobs.latest_line_status(_stream(spark, f"{work}/src", schemas.LINE_STATUS_RAW), f"{work}/log", f"{work}/ck").awaitTermination()
    assert_same(spark_rows(sjobs.current_line_status(spark, f"{work}/log")), spark_rows(staging.stage_line_status(raw)))


def test_enriched_row_removed_when_new_reading_does_not_join(spark):
    work = run_dir(spark, "test-enriched")
    stops = spark.createDataFrame([("S1", "Stop one", 51.0, 0.1, "StopPoint")], staging.STAGED_STOP_COLUMNS)
    status = spark.createDataFrame([("L1", "L1", "bus", 10, "Good Service", "No disruptions", T0)],
                                   "line_id string, line_name string, mode_name string, status_severity bigint, "
                                   "severity_description string, reason string, created_at timestamp")
    src = f"{work}/src"
    _write(spark, src, "part=1", [_arrival("a", T0 + dt.timedelta(minutes=5), 1), _arrival("b", T0, 2)], schemas.ARRIVALS_RAW)
    # An earlier reading of "a" at a stop without metadata: "a" leaves the enriched table.
    _write(spark, src, "part=2", [_arrival("a", T0, 3, stop="S404")], schemas.ARRIVALS_RAW)
    sjobs.arrivals_enriched(_stream(spark, src, schemas.ARRIVALS_RAW), stops, status, f"{work}/log", f"{work}/ck").awaitTermination()
    assert [r.trip_id for r in sjobs.current_enriched(spark, f"{work}/log").collect()] == ["b"]


def test_merges_are_order_free_and_idempotent(spark, data_dir):
    raw = spark.read.schema(schemas.ARRIVALS_RAW).parquet(f"{data_dir}/odd/arrivals_raw.parquet")
    store = arrivals_store(spark, run_dir(spark, "test-merge"), buckets=8)
    first, middle, last = slices(raw, "ingest_seq", 3)
    batches = [last, first, middle]
    for b in batches:
        store.merge(b)
    expected = spark_rows(staging.stage_arrivals(raw))
    assert_same(spark_rows(store.current().select(*staging.STAGED_ARRIVAL_COLUMNS)), expected)
    store.merge(batches[1])
    assert_same(spark_rows(store.current().select(*staging.STAGED_ARRIVAL_COLUMNS)), expected)

    status_raw = spark.read.schema(schemas.LINE_STATUS_RAW).parquet(f"{data_dir}/odd/line_status_raw.parquet")
    sstore = line_status_store(spark, run_dir(spark, "test-merge-status"), buckets=4)
    for part in reversed(slices(status_raw, "ingest_seq", 2)):
        sstore.merge(part)
    assert_same(spark_rows(sstore.current().select(*staging.STAGED_STATUS_COLUMNS)),
                spark_rows(staging.stage_line_status(status_raw)))


def test_ingest_streams_equal_batch(spark, data_dir):
    from busflow.operators import normalize
    from busflow.plans import producer

    root = f"{data_dir}/odd"
    work = run_dir(spark, "test-ingest-stream")
    responses = spark.read.schema(schemas.API_RESPONSES).parquet(f"{root}/api_responses.parquet")
    for i, part in enumerate(slices(responses, "poll_id", 3)):
        part.coalesce(1).write.parquet(f"{work}/src/part={i}")
    stream = _stream(spark, f"{work}/src", schemas.API_RESPONSES)
    sjobs.ingest_arrivals(stream, f"{work}/arr", f"{work}/ck-arr").awaitTermination()
    sjobs.ingest_line_status(_stream(spark, f"{work}/src", schemas.API_RESPONSES), f"{work}/st", f"{work}/ck-st").awaitTermination()
    sjobs.batch_counts(_stream(spark, f"{work}/src", schemas.API_RESPONSES), f"{work}/bc", f"{work}/ck-bc").awaitTermination()
    assert_same(spark_rows(spark.read.parquet(f"{work}/arr").drop("topic", "value")),
                spark_rows(normalize.ingest_arrivals(responses)))
    assert_same(spark_rows(spark.read.parquet(f"{work}/st").drop("topic", "value")),
                spark_rows(normalize.ingest_line_status(responses)))
    assert_same(spark_rows(sjobs.current_batch_counts(spark, f"{work}/bc")),
                spark_rows(producer.batch_counts(producer.published_messages(responses))))


def test_compacted_reads_equal_full_changelog_reads(spark):
    from busflow.streaming import keyed

    work = run_dir(spark, "test-compact")
    src = f"{work}/src"
    _write(spark, src, "part=1", [_arrival("a", T0 + dt.timedelta(minutes=5), 1), _arrival("b", T0, 2)], schemas.ARRIVALS_RAW)
    _write(spark, src, "part=2", [_arrival("a", T0, 3)], schemas.ARRIVALS_RAW)
    sjobs.resolve_late_arrivals(_stream(spark, src, schemas.ARRIVALS_RAW), f"{work}/log", f"{work}/ck").awaitTermination()
    keyed.compact(spark, f"{work}/log", ["trip_id"], f"{work}/base")
    _write(spark, src, "part=3", [_arrival("b", None, 4), _arrival("c", T0, 5)], schemas.ARRIVALS_RAW)
    sjobs.resolve_late_arrivals(_stream(spark, src, schemas.ARRIVALS_RAW), f"{work}/log", f"{work}/ck").awaitTermination()
    full = keyed.current(spark, f"{work}/log", ["trip_id"], staging.STAGED_ARRIVAL_COLUMNS)
    based = keyed.current(spark, f"{work}/log", ["trip_id"], staging.STAGED_ARRIVAL_COLUMNS, base=f"{work}/base")
    assert_same(spark_rows(based), spark_rows(full))
    everything = spark.read.schema(schemas.ARRIVALS_RAW).parquet(src)
    assert_same(spark_rows(based), spark_rows(staging.stage_arrivals(everything)))


def test_ingest_stream_resumes_without_repeats(spark, data_dir):
    from busflow.operators import normalize

    root = f"{data_dir}/odd"
    work = run_dir(spark, "test-ingest-resume")
    responses = spark.read.schema(schemas.API_RESPONSES).parquet(f"{root}/api_responses.parquet")
    first, second = slices(responses, "poll_id", 2)
    first.coalesce(1).write.parquet(f"{work}/src/part=0")
    sjobs.ingest_arrivals(_stream(spark, f"{work}/src", schemas.API_RESPONSES), f"{work}/out", f"{work}/ck").awaitTermination()
    second.coalesce(1).write.parquet(f"{work}/src/part=1")
    sjobs.ingest_arrivals(_stream(spark, f"{work}/src", schemas.API_RESPONSES), f"{work}/out", f"{work}/ck").awaitTermination()
    assert_same(spark_rows(spark.read.parquet(f"{work}/out").drop("topic", "value")),
                spark_rows(normalize.ingest_arrivals(responses)))
