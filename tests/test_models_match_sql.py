"""Every model and report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from busflow import jobs
from busflow.plans import data_tests, pipeline
from tests.support import assert_same, duckdb_rows, spark_rows

# Models whose staged stop columns are the lowest-ingest copy in both engines.
MODEL_JOBS = sorted(pipeline.MODEL_SQL)


@pytest.mark.parametrize("name", MODEL_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, root)
    assert_same(spark_rows(df), duckdb_rows(pipeline.model_sql(name), root))


@pytest.mark.parametrize(
    "name,tests",
    [("test_stg_arrivals", data_tests.STG_ARRIVALS_TESTS), ("run_all_tests", data_tests.ALL_TESTS)],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_data_tests_match_sql(spark, data_dir, name, tests, scale):
    root = f"{data_dir}/{scale}"
    deps = tuple(sorted({t.model for t in tests}))
    expected = duckdb_rows(pipeline.model_sql("", data_tests.tests_sql(tests), deps), root)
    assert_same(spark_rows(getattr(jobs, name)(spark, root)), expected)


def test_model_laws(spark, data_dir):
    m = pipeline.Models.from_tables(spark, f"{data_dir}/odd")
    enriched, fact, health = (m.int_arrivals_enriched.count(), m.fct_arrivals.count(), m.int_line_health.count())
    assert enriched <= fact <= health == m.stg_arrivals.count()
    per_station = m.fct_arrivals.groupBy("station_name").count().agg({"count": "sum"}).first()[0]
    assert per_station == fact


def test_build_models_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same(spark_rows(jobs.build_models(spark, root)), duckdb_rows(pipeline.model_counts_sql(), root))
