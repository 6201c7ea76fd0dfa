"""The declared data tests of the models, grouped as the test jobs run them."""

from __future__ import annotations

from busflow.operators.quality import DataTest

# Directions and modes a staged arrival may carry.
ACCEPTED_DIRECTIONS = ("inbound", "outbound")
ACCEPTED_MODES = ("bus",)

STG_ARRIVALS_TESTS = [
    DataTest("stg_arrivals", "unique", "trip_id"),
    DataTest("stg_arrivals", "not_null", "trip_id"),
    DataTest("stg_arrivals", "accepted_values", "direction", ACCEPTED_DIRECTIONS),
    DataTest("stg_arrivals", "accepted_values", "mode_name", ACCEPTED_MODES),
]
STG_LINE_STATUS_TESTS = [
    DataTest("stg_line_status", "unique", "line_id"),
    DataTest("stg_line_status", "not_null", "line_id"),
]
STG_STOP_POINTS_TESTS = [
    DataTest("stg_stop_points", "unique", "naptan_id"),
    DataTest("stg_stop_points", "not_null", "naptan_id"),
]
FCT_ARRIVALS_TESTS = [
    DataTest("fct_arrivals", "unique", "trip_id"),
    DataTest("fct_arrivals", "not_null", "trip_id"),
]
DIM_LINES_TESTS = [
    DataTest("dim_lines", "unique", "line_id"),
    DataTest("dim_lines", "not_null", "line_id"),
    DataTest("dim_lines", "not_null", "line_name"),
]
DIM_STOPPOINTS_TESTS = [
    DataTest("dim_stoppoints", "unique", "naptan_id"),
    DataTest("dim_stoppoints", "not_null", "naptan_id"),
]
REPORT_KEY_TESTS = [
    DataTest("busiest_stations", "unique", "station_name"),
    DataTest("busiest_stations", "not_null", "station_name"),
    DataTest("time_to_station", "unique", "trip_id"),
    DataTest("time_to_station", "not_null", "trip_id"),
    DataTest("active_stops", "unique", "naptan_id"),
    DataTest("active_stops", "not_null", "naptan_id"),
]
ALL_TESTS = (
    STG_ARRIVALS_TESTS + STG_LINE_STATUS_TESTS + STG_STOP_POINTS_TESTS + FCT_ARRIVALS_TESTS
    + DIM_LINES_TESTS + DIM_STOPPOINTS_TESTS + REPORT_KEY_TESTS
)


def tests_sql(tests: list[DataTest]) -> str:
    """Reference SQL of a list of tests over views named after the models."""
    parts = []
    for t in tests:
        if t.kind == "unique":
            q = (f"SELECT count(*) AS f FROM (SELECT {t.column} FROM {t.model} WHERE {t.column} IS NOT NULL "
                 f"GROUP BY {t.column} HAVING count(*) > 1)")
        elif t.kind == "not_null":
            q = f"SELECT count(*) AS f FROM {t.model} WHERE {t.column} IS NULL"
        else:
            allowed = ", ".join(f"'{v}'" for v in t.values)
            q = (f"SELECT count(DISTINCT {t.column}) AS f FROM {t.model} "
                 f"WHERE {t.column} IS NOT NULL AND {t.column} NOT IN ({allowed})")
        parts.append(
            f"SELECT '{t.model}' AS model, '{t.kind}' AS test, '{t.column}' AS \"column\", "
            f"CAST(f AS BIGINT) AS failures, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({q})"
        )
    return "\nUNION ALL\n".join(parts)
