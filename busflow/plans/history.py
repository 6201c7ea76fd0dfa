"""What happened on the road: how long each line status held, when predicted buses
came, how late they were and how regularly they ran.

Looking up a preceding row usually sorts a whole line or stop in one task.  Here
every line or stop is cut into days, looked up day by day in parallel, and one row
per day carries the last value over into the days after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busflow.operators.dedup import keep_one
from busflow.session import shared_root

_DAY = "__day"
STATUS_COLUMNS = ["status_severity", "severity_description", "reason"]


def nearest(df: DataFrame, keys: list[str], at: str, value: str, name: str, ties: tuple[str, ...] = (),
            after: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the rows of equal ``keys`` before
    each row, in order of the instant ``at`` and then ``ties``; with ``after``, the first
    among the rows behind it.  NULL where there is none."""
    shared_root(df.sparkSession)
    df = df.withColumn(_DAY, F.date_trunc("day", at)).checkpoint()

    def passed(by: list[str], order: tuple[str, ...]):
        columns = [F.desc(c) if after else F.asc(c) for c in order]
        return Window.partitionBy(*by).orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)

    pick = F.min_by if after else F.max_by
    rank = F.when(F.col(value).isNotNull(), F.struct(at, *ties))
    days = df.groupBy(*keys, _DAY).agg(pick(value, rank).alias("__last"))
    carried = days.select(
        *[F.col(k).alias(f"__{i}") for i, k in enumerate(keys)], F.col(_DAY).alias("__carried_day"),
        F.last("__last", ignorenulls=True).over(passed(keys, (_DAY,))).alias("__carried"),
    )
    same = F.col(_DAY) == F.col("__carried_day")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__{i}"))
    within = F.last(value, ignorenulls=True).over(passed([*keys, _DAY], (at, *ties)))
    return df.withColumn("__within", within).join(carried, same, "left").select(
        *[c for c in df.columns if c != _DAY], F.coalesce("__within", "__carried").alias(name))


def _whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(1_000_000)).cast("bigint")


def line_status_history(line_status_raw: DataFrame) -> DataFrame:
    """Every change of a line's severity, description or reason, with the period
    ``[valid_from, valid_to)`` it held; the current status has no ``valid_to``.

    Of several statuses created at the same instant the last one loaded counts.
    """
    dated = line_status_raw.where(F.col("created").isNotNull())
    counted = keep_one(dated, ["id", "created"], [F.col("ingest_seq")], "max").select(
        F.col("id").alias("line_id"), F.col("created").alias("valid_from"),
        F.struct(F.col("statusSeverity").alias("status_severity"),
                 F.col("statusSeverityDescription").alias("severity_description"), "reason").alias("status"),
    )
    seen = nearest(counted, ["line_id"], "valid_from", "status", "previous")
    same = F.col("previous").isNotNull()
    for c in STATUS_COLUMNS:
        same = same & F.col(f"status.{c}").eqNullSafe(F.col(f"previous.{c}"))
    changes = seen.where(~same).drop("previous")
    return nearest(changes, ["line_id"], "valid_from", "valid_from", "valid_to", after=True).select(
        "line_id", "valid_from", "valid_to", "status.*")


def arrivals(arrivals_raw: DataFrame) -> DataFrame:
    """One arrival per prediction id: where and when its last reading expects the bus,
    and how many seconds later that is than its first reading said."""
    read = arrivals_raw.where(
        F.col("id").isNotNull() & F.col("timing_read").isNotNull() & F.col("expectedArrival").isNotNull())
    rank = F.struct("timing_read", "ingest_seq")
    last = F.struct(F.col("lineId").alias("line_id"), F.col("naptanId").alias("naptan_id"),
                    F.col("vehicleId").alias("vehicle_id"), "direction", F.col("expectedArrival").alias("arrived_at"))
    ends = read.groupBy(F.col("id").alias("trip_id")).agg(
        F.min_by("expectedArrival", rank).alias("first_expected"), F.max_by(last, rank).alias("last"))
    return ends.select("trip_id", "last.*", _whole_seconds("first_expected", "last.arrived_at").alias("delay_seconds"))


def _with_status(arrived: DataFrame, history: DataFrame) -> DataFrame:
    """Arrivals with ``period``, the status period of their line at ``arrived_at``."""
    period = F.struct("valid_from", *STATUS_COLUMNS)
    changes = history.select("line_id", F.col("valid_from").alias("arrived_at"), period.alias("period"),
                             F.lit(0).alias("is_arrival"))
    events = arrived.withColumn("is_arrival", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    found = nearest(events, ["line_id"], "arrived_at", "period", "current", ties=("is_arrival",))
    return found.where("is_arrival = 1").select(*arrived.columns, F.col("current").alias("period"))


def arrival_delays(arrivals_raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every arrival with its delay and its line's status at that moment (NULL before the line's first)."""
    found = _with_status(arrivals(arrivals_raw), history)
    return found.select("trip_id", "line_id", "naptan_id", "vehicle_id", "direction", "arrived_at", "delay_seconds",
                        *[F.col(f"period.{c}").alias(c) for c in STATUS_COLUMNS])


def disruption_impact(arrivals_raw: DataFrame, history: DataFrame) -> DataFrame:
    """Arrivals, stops served and mean delay of every status period; periods without arrivals count 0."""
    found = _with_status(arrivals(arrivals_raw), history).where(F.col("period").isNotNull())
    per_period = found.groupBy("line_id", F.col("period.valid_from").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("num_arrivals"), F.count_distinct("naptan_id").alias("num_stops"),
        F.avg("delay_seconds").alias("avg_delay_seconds"))
    return history.join(per_period, ["line_id", "valid_from"], "left").select(
        "line_id", "valid_from", "valid_to", *STATUS_COLUMNS,
        F.coalesce("num_arrivals", F.lit(0)).alias("num_arrivals"),
        F.coalesce("num_stops", F.lit(0)).alias("num_stops"), "avg_delay_seconds")


def headway_regularity(arrivals_raw: DataFrame) -> DataFrame:
    """Gaps between successive buses of a line and direction at a stop, per UTC hour of day.

    ``avg_wait_seconds`` is the mean wait of passengers who come at random: long gaps
    catch more of them, so it exceeds half the mean gap unless buses are evenly spaced.
    """
    stops = nearest(arrivals(arrivals_raw), ["naptan_id", "line_id", "direction"], "arrived_at", "arrived_at",
                    "previous", ties=("trip_id",))
    gaps = stops.where(F.col("previous").isNotNull()).select(
        "line_id", "direction", F.hour("arrived_at").alias("hour"), _whole_seconds("previous", "arrived_at").alias("gap"))
    exact = F.col("gap").cast("decimal(18,0)")
    total = F.sum("gap").cast("double")
    return gaps.groupBy("line_id", "direction", "hour").agg(
        F.count(F.lit(1)).alias("num_headways"), F.avg("gap").alias("avg_headway_seconds"),
        F.when(total > 0, F.sum(exact * exact).cast("double") / (2 * total)).alias("avg_wait_seconds"))


def prediction_accuracy(arrivals_raw: DataFrame) -> DataFrame:
    """Mean error of predicted arrival times per line and whole minutes ahead.

    Every reading but a prediction's last is scored against the last; positive errors
    are buses that came later than predicted.  Copies of a reading count once.
    """
    read = arrivals_raw.where(
        F.col("id").isNotNull() & F.col("timing_read").isNotNull() & F.col("expectedArrival").isNotNull())
    last = read.groupBy("id").agg(F.max_by(F.struct("ingest_seq", F.col("expectedArrival").alias("arrived_at")),
                                           F.struct("timing_read", "ingest_seq")).alias("last"))
    readings = read.select("id", "ingest_seq", "lineId", "timeToStation", "expectedArrival").dropDuplicates(
        ["id", "ingest_seq"])
    scored = readings.join(last, "id").where(F.col("ingest_seq") != F.col("last.ingest_seq")).select(
        F.col("lineId").alias("line_id"), (F.col("timeToStation") / 60).cast("bigint").alias("lead_minutes"),
        _whole_seconds("expectedArrival", "last.arrived_at").alias("error"))
    return scored.groupBy("line_id", "lead_minutes").agg(
        F.count(F.lit(1)).alias("num_readings"), F.avg("error").alias("avg_error_seconds"),
        F.avg(F.abs("error")).alias("avg_abs_error_seconds"))


def stop_dwell_by_hour(enriched: DataFrame) -> DataFrame:
    """Enriched arrivals counted per stop and UTC hour of their expected arrival."""
    return enriched.groupBy("naptan_id", F.date_trunc("hour", "expected_arrival").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("num_arrivals"))


def _seconds_sql(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


LINE_STATUS_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM line_status_raw WHERE created IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, created ORDER BY ingest_seq DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
         OR statusSeverity IS DISTINCT FROM lag(statusSeverity) OVER w
         OR statusSeverityDescription IS DISTINCT FROM lag(statusSeverityDescription) OVER w
         OR reason IS DISTINCT FROM lag(reason) OVER w AS changed
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY created)
)
SELECT id AS line_id, created AS valid_from, lead(created) OVER (PARTITION BY id ORDER BY created) AS valid_to,
       statusSeverity AS status_severity, statusSeverityDescription AS severity_description, reason
FROM marked WHERE changed
"""

_RANKED_SQL = """
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timing_read, ingest_seq) AS first_rank,
         row_number() OVER (PARTITION BY id ORDER BY timing_read DESC, ingest_seq DESC) AS last_rank
  FROM (SELECT DISTINCT ON (ingest_seq) * FROM arrivals_raw)
  WHERE id IS NOT NULL AND timing_read IS NOT NULL AND expectedArrival IS NOT NULL
"""

ARRIVAL_DELAYS_SQL = f"""
WITH ranked AS ({_RANKED_SQL})
SELECT l.id AS trip_id, l.lineId AS line_id, l.naptanId AS naptan_id, l.vehicleId AS vehicle_id, l.direction,
       l.expectedArrival AS arrived_at, {_seconds_sql("f.expectedArrival", "l.expectedArrival")} AS delay_seconds,
       h.status_severity, h.severity_description, h.reason
FROM ranked l JOIN ranked f ON f.id = l.id AND f.first_rank = 1
LEFT JOIN line_status_history h ON h.line_id = l.lineId AND h.valid_from <= l.expectedArrival
     AND (h.valid_to > l.expectedArrival OR h.valid_to IS NULL)
WHERE l.last_rank = 1
"""

DISRUPTION_IMPACT_SQL = """
SELECT h.line_id, h.valid_from, h.valid_to, h.status_severity, h.severity_description, h.reason,
       count(a.trip_id) AS num_arrivals, count(DISTINCT a.naptan_id) AS num_stops,
       avg(a.delay_seconds) AS avg_delay_seconds
FROM line_status_history h LEFT JOIN arrival_delays a ON a.line_id = h.line_id AND a.arrived_at >= h.valid_from
     AND (a.arrived_at < h.valid_to OR h.valid_to IS NULL)
GROUP BY ALL
"""

HEADWAY_REGULARITY_SQL = f"""
WITH ordered AS (
  SELECT *, lag(arrived_at) OVER (PARTITION BY naptan_id, line_id, direction ORDER BY arrived_at) AS previous
  FROM arrival_delays
), gaps AS (
  SELECT line_id, direction, CAST(hour(arrived_at) AS INTEGER) AS hour, {_seconds_sql("previous", "arrived_at")} AS gap
  FROM ordered WHERE previous IS NOT NULL
)
SELECT line_id, direction, hour, count(*) AS num_headways, avg(gap) AS avg_headway_seconds,
       CASE WHEN sum(gap) > 0 THEN sum(gap * gap) / (2.0 * sum(gap)) END AS avg_wait_seconds
FROM gaps GROUP BY line_id, direction, hour
"""

PREDICTION_ACCURACY_SQL = f"""
WITH ranked AS ({_RANKED_SQL}), scored AS (
  SELECT r.lineId AS line_id, CAST(trunc(r.timeToStation / 60.0) AS BIGINT) AS lead_minutes,
         {_seconds_sql("r.expectedArrival", "l.expectedArrival")} AS error
  FROM ranked r JOIN ranked l ON l.id = r.id AND l.last_rank = 1 WHERE r.last_rank > 1
)
SELECT line_id, lead_minutes, count(*) AS num_readings, avg(error) AS avg_error_seconds,
       avg(abs(error)) AS avg_abs_error_seconds
FROM scored GROUP BY line_id, lead_minutes
"""

STOP_DWELL_BY_HOUR_SQL = """
SELECT naptan_id, date_trunc('hour', expected_arrival) AS arrival_hour, count(*) AS num_arrivals
FROM int_arrivals_enriched GROUP BY ALL
"""
