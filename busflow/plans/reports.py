"""Reports over the fact and the enriched arrivals.

Counts and means are grouped aggregates with a partial (map-side) step, so a
hot stop or line is pre-aggregated before the shuffle.  The top-k reports sort
with a deterministic tie-break and are planned as ``TakeOrderedAndProject``:
each partition keeps its own top k and only those rows meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busflow.functions.columns import minutes_between, truncate_to
from busflow.operators.joins import sized
from busflow.session import shared_root

# Status severity the delay report treats as "delayed".
DELAY_SEVERITY = 0
# Severity of a line running a good service.
GOOD_SERVICE_SEVERITY = 10
# Rows returned by the top-k reports.
TOP_K = 10


def arrivals_per_stop(enriched: DataFrame) -> DataFrame:
    """Enriched arrivals counted per stop id, every stop."""
    return enriched.groupBy("naptan_id").agg(F.count(F.lit(1)).alias("num_arrivals"))


def active_stops(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k stops with the most enriched arrivals; ties go to the lower stop id."""
    return (
        arrivals_per_stop(enriched)
        .orderBy(F.desc("num_arrivals"), F.asc_nulls_last("naptan_id"))
        .limit(k)
    )


def arrivals_per_station(fact: DataFrame) -> DataFrame:
    """Fact rows counted per station name; stops sharing a name merge."""
    return fact.groupBy("station_name").agg(F.count(F.lit(1)).alias("num_arrivals"))


def busiest_stations(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k station names with the most fact rows; ties go to the lower name."""
    return (
        arrivals_per_station(fact)
        .orderBy(F.desc("num_arrivals"), F.asc_nulls_last("station_name"))
        .limit(k)
    )


def _wait_columns() -> list:
    return [
        F.avg("time_to_station").alias("avg_time_to_station_seconds"),
        F.avg(minutes_between(F.col("timing_source"), F.col("expected_arrival"))).alias("avg_time_to_station"),
    ]


def average_wait(fact: DataFrame, key: str = "trip_id") -> DataFrame:
    """Mean predicted wait per group, in seconds and in whole elapsed minutes.

    Grouped by ``trip_id`` every group holds one fact row; ``key`` can name a
    coarser grouping.
    """
    return fact.groupBy(key).agg(*_wait_columns())


def time_to_station(fact: DataFrame, k: int = TOP_K, key: str = "trip_id") -> DataFrame:
    """The k groups with the longest mean wait in seconds (NULL last); ties go to the lower key."""
    return (
        average_wait(fact, key)
        .orderBy(F.desc_nulls_last("avg_time_to_station_seconds"), F.asc_nulls_last(key))
        .limit(k)
    )


def line_delays(health: DataFrame, severity: int = DELAY_SEVERITY, grain: str = "day") -> DataFrame:
    """Lines whose current status has ``severity``, with the status time truncated to ``grain``.

    The column keeps the name ``delay_hour`` whatever the grain.  The filter sits
    above the join and the status deduplication, so only the current status of a
    line counts; Catalyst turns the left join into an inner one.
    """
    return (
        health.where(F.col("status_severity") == F.lit(severity))
        .select(truncate_to(grain, F.col("created_at")).alias("delay_hour"), "line_id")
        .distinct()
    )


def average_wait_by_line(stg_arrivals: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Mean predicted wait per line over staged arrivals on lines with a status."""
    status = sized(stg_status.select("line_id"))
    joined = stg_arrivals.join(status, "line_id")
    return joined.groupBy("line_id").agg(F.count(F.lit(1)).alias("num_arrivals"), *_wait_columns())


def average_delay_per_line(arrivals_raw: DataFrame, stg_status: DataFrame) -> DataFrame:
    """How far predicted arrivals slip, averaged per line.

    A prediction is read several times while its bus approaches.  Its delay is
    the shift of ``expectedArrival`` from its earliest reading to its latest
    (by ``timing_read``, then load order): positive when the bus is later than
    first predicted.  Per line of the prediction's earliest reading, on lines
    with a current status: the number of predictions, how many were read more
    than once, the mean and largest delay in seconds, and the line's current
    severity.  Readings without an id or a ``timing_read`` are not ordered in
    time and are left out.
    """
    readings = arrivals_raw.where(F.col("id").isNotNull() & F.col("timing_read").isNotNull())
    rank = F.struct(F.col("timing_read"), F.col("ingest_seq"))
    per_prediction = readings.groupBy("id").agg(
        F.min_by("lineId", rank).alias("line_id"),
        F.min_by("expectedArrival", rank).alias("first_expected"),
        F.max_by("expectedArrival", rank).alias("last_expected"),
        F.count(F.lit(1)).alias("readings"),
    )
    # Delays are averaged in whole microseconds, whose sums are exact, then shown in seconds.
    delay = F.unix_micros("last_expected") - F.unix_micros("first_expected")
    status = sized(stg_status.select("line_id", "status_severity", "severity_description"))
    return (
        per_prediction.withColumn("delay_micros", delay)
        .groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("num_predictions"),
            F.count(F.when(F.col("readings") > 1, True)).alias("num_reread"),
            (F.avg("delay_micros") / F.lit(1_000_000)).alias("avg_delay_seconds"),
            (F.max("delay_micros") / F.lit(1_000_000)).alias("max_delay_seconds"),
        )
        .join(status, "line_id")
    )


def station_congestion_index(enriched: DataFrame) -> DataFrame:
    """A congestion index per stop of the enriched arrivals.

    For every stop: its arrivals, the distinct lines and vehicles serving it, the
    mean predicted wait, and the share of its arrivals on lines whose current
    status is not a good service.  ``congestion_index`` is the stop's arrivals
    divided by the mean arrivals of all stops (1.0 is an average stop), and
    ``disrupted_share`` weights it by how many of those arrivals are disrupted.
    """
    per_stop = enriched.groupBy("naptan_id").agg(
        F.first("common_name").alias("common_name"),
        F.count(F.lit(1)).alias("num_arrivals"),
        F.count_distinct("line_id").alias("num_lines"),
        F.count_distinct("vehicle_id").alias("num_vehicles"),
        F.avg("time_to_station").alias("avg_time_to_station_seconds"),
        F.avg(F.when(F.col("status_severity") != F.lit(GOOD_SERVICE_SEVERITY), 1.0).otherwise(0.0)).alias(
            "disrupted_share"
        ),
    )
    # The per-stop table (one row per stop) is checkpointed so the enriched
    # arrivals are aggregated once for both the mean and the result.
    shared_root(enriched.sparkSession)
    per_stop = per_stop.checkpoint(eager=True)
    mean_arrivals = per_stop.agg(F.avg("num_arrivals")).first()[0]
    return per_stop.withColumn(
        "congestion_index", F.col("num_arrivals") / F.lit(mean_arrivals if mean_arrivals else None)
    )


ARRIVALS_PER_STOP_SQL = """
SELECT naptan_id, count(*) AS num_arrivals FROM int_arrivals_enriched GROUP BY naptan_id
"""

ACTIVE_STOPS_SQL = """
SELECT naptan_id, count(*) AS num_arrivals FROM int_arrivals_enriched GROUP BY naptan_id
ORDER BY num_arrivals DESC, naptan_id ASC NULLS LAST LIMIT 10
"""

ARRIVALS_PER_STATION_SQL = """
SELECT station_name, count(*) AS num_arrivals FROM fct_arrivals GROUP BY station_name
"""

BUSIEST_STATIONS_SQL = """
SELECT station_name, count(*) AS num_arrivals FROM fct_arrivals GROUP BY station_name
ORDER BY num_arrivals DESC, station_name ASC NULLS LAST LIMIT 10
"""

_MINUTES_SQL = (
    "CAST(trunc((epoch_us(expected_arrival) - epoch_us(timing_source)) / 60000000.0) AS BIGINT)"
)

AVERAGE_WAIT_SQL = f"""
SELECT trip_id, avg(time_to_station) AS avg_time_to_station_seconds,
       avg({_MINUTES_SQL}) AS avg_time_to_station
FROM fct_arrivals GROUP BY trip_id
"""

TIME_TO_STATION_SQL = AVERAGE_WAIT_SQL + """
ORDER BY avg_time_to_station_seconds DESC NULLS LAST, trip_id ASC NULLS LAST LIMIT 10
"""

LINE_DELAYS_SQL = """
SELECT DISTINCT date_trunc('day', created_at) AS delay_hour, line_id
FROM int_line_health WHERE status_severity = 0
"""

LINE_DELAYS_HOURLY_SQL = """
SELECT DISTINCT date_trunc('hour', created_at) AS delay_hour, line_id
FROM int_line_health WHERE status_severity = 0
"""

AVERAGE_WAIT_BY_LINE_SQL = f"""
SELECT a.line_id, count(*) AS num_arrivals, avg(a.time_to_station) AS avg_time_to_station_seconds,
       avg({_MINUTES_SQL}) AS avg_time_to_station
FROM stg_arrivals a JOIN stg_line_status l ON a.line_id = l.line_id
GROUP BY a.line_id
"""

AVERAGE_DELAY_PER_LINE_SQL = """
WITH r AS (SELECT * FROM arrivals_raw WHERE id IS NOT NULL AND timing_read IS NOT NULL),
p AS (
  SELECT id, lineId, expectedArrival, count(*) OVER (PARTITION BY id) AS readings,
         row_number() OVER (PARTITION BY id ORDER BY timing_read, ingest_seq) AS first_rank,
         row_number() OVER (PARTITION BY id ORDER BY timing_read DESC, ingest_seq DESC) AS last_rank
  FROM r
),
f AS (SELECT id, lineId AS line_id, expectedArrival AS first_expected, readings FROM p WHERE first_rank = 1),
l AS (SELECT id, expectedArrival AS last_expected FROM p WHERE last_rank = 1),
d AS (
  SELECT f.line_id, f.readings, epoch_us(l.last_expected) - epoch_us(f.first_expected) AS delay_micros
  FROM f JOIN l USING (id)
),
a AS (
  SELECT line_id, count(*) AS num_predictions, count(*) FILTER (WHERE readings > 1) AS num_reread,
         avg(delay_micros) / 1000000.0 AS avg_delay_seconds, max(delay_micros) / 1000000.0 AS max_delay_seconds
  FROM d GROUP BY line_id
)
SELECT a.*, s.status_severity, s.severity_description FROM a JOIN stg_line_status s USING (line_id)
"""

STATION_CONGESTION_INDEX_SQL = """
WITH ps AS (
  SELECT naptan_id, min(common_name) AS common_name, count(*) AS num_arrivals,
         count(DISTINCT line_id) AS num_lines, count(DISTINCT vehicle_id) AS num_vehicles,
         avg(time_to_station) AS avg_time_to_station_seconds,
         avg(CASE WHEN status_severity <> 10 THEN 1.0 ELSE 0.0 END) AS disrupted_share
  FROM int_arrivals_enriched GROUP BY naptan_id
)
SELECT *, num_arrivals / (SELECT avg(num_arrivals) FROM ps) AS congestion_index FROM ps
"""
