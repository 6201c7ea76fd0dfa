"""Declared schemas of the feeds, the raw tables and the staged models.

Every reader declares its schema; nothing is inferred.  Integers are 64-bit,
coordinates are doubles and instants are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

# The 26 fields of an arrival message, in message order.  The first 21 are the
# top-level prediction fields; the last five are lifted out of its ``timing`` object.
ARRIVAL_FIELDS = [
    ("id", S), ("operationType", L), ("vehicleId", S), ("naptanId", S), ("stationName", S),
    ("lineId", S), ("lineName", S), ("platformName", S), ("direction", S), ("bearing", S),
    ("tripId", S), ("baseVersion", S), ("destinationNaptanId", S), ("destinationName", S),
    ("timestamp", T), ("timeToStation", L), ("currentLocation", S), ("towards", S),
    ("expectedArrival", T), ("timeToLive", T), ("modeName", S),
    ("timing_source", T), ("timing_insert", T), ("timing_read", T), ("timing_sent", T),
    ("timing_received", T),
]
ARRIVAL_NAMES = [n for n, _ in ARRIVAL_FIELDS]
ARRIVAL_INSTANTS = [n for n, t in ARRIVAL_FIELDS if t == T]
ARRIVAL_INTEGERS = [n for n, t in ARRIVAL_FIELDS if t == L]
# Keys of the nested ``timing`` object of a prediction, lifted to ``timing_<key>``.
TIMING_KEYS = ["source", "insert", "read", "sent", "received"]

# The 7 fields of a line-status message.
STATUS_FIELDS = [
    ("id", S), ("name", S), ("modeName", S), ("statusSeverity", L),
    ("statusSeverityDescription", S), ("reason", S), ("created", T),
]
STATUS_NAMES = [n for n, _ in STATUS_FIELDS]

# The 5 fields of a stop message.
STOP_FIELDS = [("naptanId", S), ("commonName", S), ("lat", D), ("lon", D), ("placeType", S)]
STOP_NAMES = [n for n, _ in STOP_FIELDS]


def _struct(fields, extra=()):
    return StructType([StructField(n, t, True) for n, t in list(fields) + list(extra)])


ARRIVALS_RAW = _struct(ARRIVAL_FIELDS, [("ingest_seq", L)])
LINE_STATUS_RAW = _struct(STATUS_FIELDS, [("ingest_seq", L)])
STOP_POINTS_RAW = _struct(STOP_FIELDS, [("ingest_seq", L)])

API_RESPONSES = _struct([
    ("response_id", L), ("feed", S), ("line_id", S), ("poll_id", L),
    ("status_code", IntegerType()), ("fetched_at", T), ("body", S),
])
FEED_MESSAGES = _struct([
    ("topic", S), ("msg_partition", IntegerType()), ("msg_offset", L), ("value", S),
    ("landed_at", T), ("object_path", S),
])

RAW_SCHEMAS = {
    "arrivals_raw": ARRIVALS_RAW,
    "line_status_raw": LINE_STATUS_RAW,
    "stop_points_raw": STOP_POINTS_RAW,
    "api_responses": API_RESPONSES,
    "feed_messages": FEED_MESSAGES,
}

# Topic names of the three feeds.
ARRIVALS_TOPIC = "arrivals-feed"
STATUS_TOPIC = "line-status-feed"
STOPS_TOPIC = "stop-points-feed"
FIELDS_OF_TOPIC = {ARRIVALS_TOPIC: ARRIVAL_FIELDS, STATUS_TOPIC: STATUS_FIELDS, STOPS_TOPIC: STOP_FIELDS}
