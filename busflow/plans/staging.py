"""Staged models: one typed, renamed row per prediction, line and stop.

Each staged model deduplicates its raw table with :func:`busflow.operators.dedup.keep_one`
and renames the columns to snake case.  The raw tables are already typed, so the
casts are identities that Catalyst removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.functions.columns import default_platform
from busflow.operators.dedup import keep_one, rank_nulls_first

# Raw arrival column -> staged name, in staged order.  ``tripId`` and
# ``ingest_seq`` are not staged; ``platformName`` gets its default on the way.
ARRIVAL_RENAMES = [
    ("id", "trip_id", "string"), ("operationType", "operation_type", "bigint"),
    ("vehicleId", "vehicle_id", "string"), ("naptanId", "naptan_id", "string"),
    ("stationName", "station_name", "string"), ("lineId", "line_id", "string"),
    ("lineName", "line_name", "string"), ("platformName", "platform_name", "string"),
    ("direction", "direction", "string"), ("bearing", "bearing", "string"),
    ("baseVersion", "base_version", "string"), ("destinationNaptanId", "destination_naptanid", "string"),
    ("destinationName", "destination_name", "string"), ("timestamp", "trip_timestamp", "timestamp"),
    ("timeToStation", "time_to_station", "bigint"), ("currentLocation", "current_location", "string"),
    ("towards", "towards", "string"), ("expectedArrival", "expected_arrival", "timestamp"),
    ("timeToLive", "time_to_live", "timestamp"), ("modeName", "mode_name", "string"),
    ("timing_source", "timing_source", "timestamp"), ("timing_insert", "timing_insert", "timestamp"),
    ("timing_read", "timing_read", "timestamp"), ("timing_sent", "timing_sent", "timestamp"),
    ("timing_received", "timing_received", "timestamp"),
]
STAGED_ARRIVAL_COLUMNS = [n for _, n, _ in ARRIVAL_RENAMES]

STATUS_RENAMES = [
    ("id", "line_id", "string"), ("name", "line_name", "string"), ("modeName", "mode_name", "string"),
    ("statusSeverity", "status_severity", "bigint"),
    ("statusSeverityDescription", "severity_description", "string"),
    ("reason", "reason", "string"), ("created", "created_at", "timestamp"),
]
STAGED_STATUS_COLUMNS = [n for _, n, _ in STATUS_RENAMES]

STOP_RENAMES = [
    ("naptanId", "naptan_id", "string"), ("commonName", "common_name", "string"),
    ("lat", "latitude", "double"), ("lon", "longitude", "double"), ("placeType", "place_type", "string"),
]
STAGED_STOP_COLUMNS = [n for _, n, _ in STOP_RENAMES]


def arrival_rank() -> list:
    """Earliest ``timing_read`` first, NULL counting as earliest, then lowest ``ingest_seq``."""
    return rank_nulls_first("timing_read") + [F.col("ingest_seq")]


def status_rank() -> list:
    """Under ``pick='max'``: latest ``created``, NULL counting as oldest, then highest ``ingest_seq``."""
    return [F.col("created").isNotNull(), F.col("created"), F.col("ingest_seq")]


def stop_rank() -> list:
    """The copy of a stop loaded first."""
    return [F.col("ingest_seq")]


def rename_arrivals(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw arrival columns to staged names and types; ``keep`` columns pass through."""
    out = []
    for src, dst, typ in ARRIVAL_RENAMES:
        c = F.col(src)
        if src == "platformName":
            c = default_platform(c)
        out.append(c.cast(typ).alias(dst))
    return df.select(*out, *[F.col(k) for k in keep])


def rename_status(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw status columns to staged names; ``keep`` columns pass through."""
    return df.select(*[F.col(s).cast(t).alias(d) for s, d, t in STATUS_RENAMES], *[F.col(k) for k in keep])


def rename_stops(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(s).cast(t).alias(d) for s, d, t in STOP_RENAMES])


def stage_arrivals(arrivals_raw: DataFrame) -> DataFrame:
    """One row per prediction id (NULL ids form one group): its earliest reading, renamed."""
    kept = keep_one(arrivals_raw.drop("tripId"), ["id"], arrival_rank(), "min")
    return rename_arrivals(kept)


def stage_line_status(line_status_raw: DataFrame) -> DataFrame:
    """One row per line id: its latest status, renamed."""
    return rename_status(keep_one(line_status_raw, ["id"], status_rank(), "max"))


def stage_stop_points(stop_points_raw: DataFrame) -> DataFrame:
    """One row per stop id, all values from one raw copy, renamed."""
    return rename_stops(keep_one(stop_points_raw, ["naptanId"], stop_rank(), "min"))


def as_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view; every read of the view re-runs its plan."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


STG_ARRIVALS_SQL = """
SELECT id AS trip_id, operationType AS operation_type, vehicleId AS vehicle_id,
       naptanId AS naptan_id, stationName AS station_name, lineId AS line_id,
       lineName AS line_name, coalesce(platformName, 'other') AS platform_name,
       direction, bearing, baseVersion AS base_version,
       destinationNaptanId AS destination_naptanid, destinationName AS destination_name,
       "timestamp" AS trip_timestamp, timeToStation AS time_to_station,
       currentLocation AS current_location, towards, expectedArrival AS expected_arrival,
       timeToLive AS time_to_live, modeName AS mode_name, timing_source, timing_insert,
       timing_read, timing_sent, timing_received
FROM (SELECT *, row_number() OVER (PARTITION BY id
                                   ORDER BY timing_read ASC NULLS FIRST, ingest_seq ASC) AS rn
      FROM arrivals_raw)
WHERE rn = 1
"""

STG_LINE_STATUS_SQL = """
SELECT id AS line_id, name AS line_name, modeName AS mode_name,
       statusSeverity AS status_severity, statusSeverityDescription AS severity_description,
       reason, created AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY id
                                   ORDER BY created DESC NULLS LAST, ingest_seq DESC) AS rn
      FROM line_status_raw)
WHERE rn = 1
"""

STG_STOP_POINTS_SQL = """
SELECT naptanId AS naptan_id, commonName AS common_name, lat AS latitude, lon AS longitude,
       placeType AS place_type
FROM (SELECT *, row_number() OVER (PARTITION BY naptanId ORDER BY ingest_seq) AS rn
      FROM stop_points_raw)
WHERE rn = 1
"""
