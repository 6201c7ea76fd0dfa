"""How well the feed and the buses ran: times without usable answers, and the speed of each line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busflow.operators.dedup import keep_one
from busflow.operators.normalize import REJECTED_RESPONSES_SQL, rejected_responses
from busflow.plans.history import arrivals, nearest

# Two pauses between polls.
MAX_GAP = dt.timedelta(seconds=400)
EARTH_RADIUS_KM = 6371.0
SPEED_STEP_KMH = 0.1


def capture_gaps(responses: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """The times longer than ``max_gap`` in which a line, or the status feed, gave no usable answer.

    An arrivals response without buses is an answer.  A gap before a line's first answer has
    no ``gap_from``, one after its last no ``gap_to``; the feed's first and last response
    then bound it.  ``failed_responses`` are those that came during the gap.
    """
    line = ["feed", "line_id"]
    polled = responses.where(F.col("feed").isin("arrivals", "line_status")).select("response_id", *line, "fetched_at")
    no_buses = (F.col("feed") == "arrivals") & (F.col("reason") == "empty")
    failed = rejected_responses(responses).where(~no_buses).select("response_id", F.lit(1).alias("failed"))
    events = polled.join(failed, "response_id", "left").select(*line, "fetched_at", F.coalesce("failed", F.lit(0)).alias("failed"))
    events = events.withColumn("answered_at", F.when(F.col("failed") == 0, F.col("fetched_at")))
    # Answers come before failures of the same instant, which are in no gap.
    seen = nearest(events, line, "fetched_at", "answered_at", "gap_from", ties=("failed",))
    between = seen.where("failed = 0").select(*line, "gap_from", F.col("fetched_at").alias("gap_to"))
    after = events.groupBy(*line).agg(F.max("answered_at").alias("gap_from")).withColumn("gap_to", F.lit(None).cast("timestamp"))
    # Two rows, one a feed.
    bounds = polled.groupBy("feed").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    length = F.unix_micros(F.coalesce("gap_to", "last")) - F.unix_micros(F.coalesce("gap_from", "first"))
    gaps = between.unionByName(after).join(F.broadcast(bounds), "feed").withColumn("micros", length).where(
        F.col("micros") > F.lit(int(max_gap.total_seconds() * 1_000_000)))
    lost = seen.where("failed = 1 AND (gap_from IS NULL OR fetched_at > gap_from)").groupBy(
        F.col("feed").alias("of_feed"), F.col("line_id").alias("of_line"), F.col("gap_from").alias("since")).agg(
        F.count("*").alias("failed_responses"))
    same = (F.col("feed") == F.col("of_feed")) & F.col("line_id").eqNullSafe(F.col("of_line")) & F.col("gap_from").eqNullSafe(F.col("since"))
    return gaps.join(lost, same, "left").select(
        *line, "gap_from", "gap_to", F.floor(F.col("micros") / 1_000_000).cast("bigint").alias("gap_seconds"),
        F.coalesce("failed_responses", F.lit(0)).alias("failed_responses"))


def medians(rows: DataFrame, keys: list[str], value: str, step: float) -> DataFrame:
    """``count`` and exact ``median`` of ``value`` in every group of ``keys``.

    Values are counted in steps first.  Only those of the steps that hold the middle are
    sorted, so no task needs a whole group.
    """
    stepped = rows.select(*keys, F.col(value).alias("value"), F.floor(F.col(value) / step).alias("step"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy(*keys, "step").agg(F.count("*").alias("n")).select(
        *keys, "step", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(group).alias("count"))
    low, high = F.floor((F.col("count") - 1) / 2), F.floor(F.col("count") / 2)
    middle = counts.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low)).drop("n")
    renamed = middle.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("step").alias("of_step"), "before", "count")
    same = F.col("step") == F.col("of_step")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "step").orderBy("value")) - 1
    ranked = stepped.join(renamed, same).withColumn("place", place)
    return ranked.where((F.col("place") == low) | (F.col("place") == high)).groupBy(*keys).agg(
        F.max("count").alias("count"), F.avg("value").alias("median"))


def _distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(lon, to_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def line_speeds(arrivals_raw: DataFrame, stop_points_raw: DataFrame) -> DataFrame:
    """How fast buses get from one stop to the next: rides and median speed per line, direction and UTC hour.

    A ride joins two successive arrivals of a vehicle on a line and direction, at different
    stops and times.  Rides from or to a stop without a position are left out.
    """
    vehicle = ["vehicle_id", "line_id", "direction"]
    arrived = arrivals(arrivals_raw).where(F.col("vehicle_id") != "").withColumn("here", F.struct("naptan_id", "arrived_at"))
    rides = nearest(arrived, vehicle, "arrived_at", "here", "left", ties=("trip_id",)).where(
        F.col("left").isNotNull() & ~F.col("left.naptan_id").eqNullSafe(F.col("naptan_id")) & (F.col("arrived_at") > F.col("left.arrived_at")))
    stops = keep_one(stop_points_raw, ["naptanId"], [F.col("ingest_seq")], "min").where("lat IS NOT NULL AND lon IS NOT NULL")
    at = lambda name, stop: stops.select(F.col("naptanId").alias(stop), F.struct("lat", "lon").alias(name))
    placed = rides.withColumn("from_stop", F.col("left.naptan_id")).join(at("start", "from_stop"), "from_stop").join(
        at("end", "naptan_id"), "naptan_id")
    hours = (F.unix_micros("arrived_at") - F.unix_micros("left.arrived_at")) / F.lit(3_600_000_000)
    speed = _distance_km(F.col("start.lat"), F.col("start.lon"), F.col("end.lat"), F.col("end.lon")) / hours
    rides = placed.select("line_id", "direction", F.hour("arrived_at").alias("hour"), speed.alias("speed"))
    return medians(rides, ["line_id", "direction", "hour"], "speed", SPEED_STEP_KMH).select(
        "line_id", "direction", "hour", F.col("count").alias("num_rides"), F.col("median").alias("median_speed_kmh"))


CAPTURE_GAPS_SQL = f"""
WITH rejected AS ({REJECTED_RESPONSES_SQL}), polled AS (
  SELECT r.feed, r.line_id, r.fetched_at,
         r.response_id NOT IN (SELECT response_id FROM rejected WHERE NOT (feed = 'arrivals' AND reason = 'empty')) AS answered
  FROM api_responses r WHERE r.feed IN ('arrivals', 'line_status')
), bounds AS (
  SELECT feed, min(fetched_at) AS first, max(fetched_at) AS last FROM polled GROUP BY feed
), answers AS (
  SELECT DISTINCT feed, line_id, fetched_at FROM polled WHERE answered
), gaps AS (
  SELECT feed, line_id, lag(fetched_at) OVER (PARTITION BY feed, line_id ORDER BY fetched_at) AS gap_from, fetched_at AS gap_to
  FROM answers
  UNION ALL
  SELECT feed, line_id, max(fetched_at) FILTER (WHERE answered), NULL FROM polled GROUP BY feed, line_id
)
SELECT g.feed, g.line_id, g.gap_from, g.gap_to,
       (epoch_us(coalesce(g.gap_to, b.last)) - epoch_us(coalesce(g.gap_from, b.first))) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM polled p WHERE p.feed = g.feed AND p.line_id IS NOT DISTINCT FROM g.line_id
        AND (g.gap_from IS NULL OR p.fetched_at > g.gap_from) AND (g.gap_to IS NULL OR p.fetched_at < g.gap_to)) AS failed_responses
FROM gaps g JOIN bounds b USING (feed)
WHERE epoch_us(coalesce(g.gap_to, b.last)) - epoch_us(coalesce(g.gap_from, b.first)) > {int(MAX_GAP.total_seconds())} * 1000000
"""

LINE_SPEEDS_SQL = f"""
WITH stops AS (
  SELECT naptanId, lat, lon FROM stop_points_raw QUALIFY row_number() OVER (PARTITION BY naptanId ORDER BY ingest_seq) = 1
), ordered AS (
  SELECT *, lag(arrived_at) OVER w AS left_at, lag(naptan_id) OVER w AS left_stop FROM arrival_delays WHERE vehicle_id <> ''
  WINDOW w AS (PARTITION BY vehicle_id, line_id, direction ORDER BY arrived_at, trip_id)
), rides AS (
  SELECT o.line_id, o.direction, CAST(hour(o.arrived_at) AS INTEGER) AS hour,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))
         / ((epoch_us(o.arrived_at) - epoch_us(o.left_at)) / 3600000000.0) AS speed
  FROM ordered o JOIN stops a ON a.naptanId = o.left_stop JOIN stops b ON b.naptanId = o.naptan_id
  WHERE o.left_stop IS DISTINCT FROM o.naptan_id AND o.arrived_at > o.left_at
    AND a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
)
SELECT line_id, direction, hour, count(*) AS num_rides, median(speed) AS median_speed_kmh FROM rides GROUP BY ALL
"""
