"""Physical plans of the models: JVM-only expressions, no cartesian products,
no single-partition windows, pruned and pushed-down scans, partial top-1
before the deduplication shuffle."""

import pytest

from busflow.plans.pipeline import MODEL_NAMES, Models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def m(spark, data_dir):
    return Models.from_tables(spark, f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_plans_stay_in_the_jvm(m, name):
    plan = _plan(m.model(name))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_dedup_is_limited_before_the_shuffle(m):
    plan = m.stg_arrivals._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(m):
    plan = m.busiest_stations._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "arrivals_raw" in line and "ReadSchema" in line]
    assert scan and "vehicleId" not in scan[0] and "stationName" in scan[0]
