"""Intermediate models, the arrivals fact and the two dimensions.

All joins are many-to-one on one string key: the staged status and stop models
are unique on their keys.  The dimension side is broadcast only after its size
is checked (:mod:`busflow.operators.joins`); a larger one is joined by shuffle,
and adaptive execution splits the hot line and stop keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busflow.operators.joins import sized

ENRICHED_COLUMNS = [
    "vehicle_id", "naptan_id", "station_name", "line_id", "line_name", "platform_name", "direction",
    "status_severity", "bearing", "trip_id", "base_version", "destination_naptanid", "destination_name",
    "trip_timestamp", "time_to_station", "current_location", "towards", "expected_arrival",
    "time_to_live", "mode_name", "common_name", "latitude", "longitude",
]

LINE_HEALTH_COLUMNS = [
    "vehicle_id", "naptan_id", "direction", "destination_name", "towards", "station_name",
    "platform_name", "line_id", "status_severity", "severity_description", "reason", "created_at",
]

FACT_COLUMNS = [
    "trip_id", "operation_type", "vehicle_id", "station_name", "platform_name", "direction",
    "destination_name", "bearing", "timing_source", "expected_arrival", "time_to_station",
    "status_severity", "severity_description", "reason", "created_at",
]


def arrivals_enriched(stg_arrivals: DataFrame, stg_stops: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Staged arrivals at a known stop on a line with a status, with the stop's name
    and position and the line's current severity."""
    stops = sized(stg_stops.select("naptan_id", "common_name", "latitude", "longitude"))
    status = sized(stg_status.select("line_id", "status_severity"))
    return stg_arrivals.join(stops, "naptan_id").join(status, "line_id").select(*ENRICHED_COLUMNS)


def line_health(stg_arrivals: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Every staged arrival with its line's current status; ``line_id`` is the status
    side's, so it is NULL when the line has no status."""
    status = sized(
        stg_status.select(
            F.col("line_id").alias("status_line_id"), "status_severity", "severity_description",
            "reason", "created_at",
        )
    )
    joined = stg_arrivals.join(status, stg_arrivals["line_id"] == status["status_line_id"], "left")
    return joined.select(
        "vehicle_id", "naptan_id", "direction", "destination_name", "towards", "station_name",
        "platform_name", F.col("status_line_id").alias("line_id"), "status_severity",
        "severity_description", "reason", "created_at",
    )


def arrivals_fact(stg_arrivals: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Staged arrivals on lines with a status, with that status; stops are not consulted."""
    status = sized(
        stg_status.select("line_id", "status_severity", "severity_description", "reason", "created_at")
    )
    return stg_arrivals.join(status, "line_id").select(*FACT_COLUMNS)


def lines_dimension(enriched: DataFrame) -> DataFrame:
    """Distinct (line_id, line_name) pairs of enriched arrivals, names as the arrivals spell them."""
    return enriched.select("line_id", "line_name").distinct()


def stops_dimension(enriched: DataFrame) -> DataFrame:
    """Distinct stops with an enriched arrival, with name and position."""
    return enriched.select("naptan_id", "common_name", "latitude", "longitude").distinct()


# Reference SQL of the models, over the staged views of the same names.
INT_ARRIVALS_ENRICHED_SQL = """
SELECT a.vehicle_id, a.naptan_id, a.station_name, a.line_id, a.line_name, a.platform_name,
       a.direction, l.status_severity, a.bearing, a.trip_id, a.base_version,
       a.destination_naptanid, a.destination_name, a.trip_timestamp, a.time_to_station,
       a.current_location, a.towards, a.expected_arrival, a.time_to_live, a.mode_name,
       s.common_name, s.latitude, s.longitude
FROM stg_arrivals a
JOIN stg_stop_points s ON a.naptan_id = s.naptan_id
JOIN stg_line_status l ON a.line_id = l.line_id
"""

INT_LINE_HEALTH_SQL = """
SELECT a.vehicle_id, a.naptan_id, a.direction, a.destination_name, a.towards, a.station_name,
       a.platform_name, l.line_id, l.status_severity, l.severity_description, l.reason, l.created_at
FROM stg_arrivals a
LEFT JOIN stg_line_status l ON a.line_id = l.line_id
"""

FCT_ARRIVALS_SQL = """
SELECT a.trip_id, a.operation_type, a.vehicle_id, a.station_name, a.platform_name, a.direction,
       a.destination_name, a.bearing, a.timing_source, a.expected_arrival, a.time_to_station,
       l.status_severity, l.severity_description, l.reason, l.created_at
FROM stg_arrivals a
JOIN stg_line_status l ON a.line_id = l.line_id
"""

DIM_LINES_SQL = "SELECT DISTINCT line_id, line_name FROM int_arrivals_enriched"

DIM_STOPPOINTS_SQL = "SELECT DISTINCT naptan_id, common_name, latitude, longitude FROM int_arrivals_enriched"
