"""Normalise captured API responses into flat feed messages, and decode them back.

Bodies are parsed once into Spark's VARIANT type: text that is not exactly one JSON
value becomes NULL instead of failing the job.  A cast of a variant
to ``array<variant>`` succeeds only for JSON arrays, and a cast of an element to
a struct succeeds only for JSON objects, so error objects, scalars and nulls
among the elements fall out without a per-row Python step.  Struct casts match
fields by exact name and drop unknown ones; a field that does not fit its type
becomes NULL on its own.  Everything stays inside Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow import schemas
from busflow.functions.columns import default_reason, json_text
from busflow.operators.dedup import keep_one


def _ddl(fields: list[tuple[str, str]]) -> str:
    return "struct<" + ", ".join(f"`{n}`: {t}" for n, t in fields) + ">"


# Wire layout of one prediction object: 21 top-level fields and the nested timing object.
_PREDICTION_TOP = [
    (n, "bigint" if n in schemas.ARRIVAL_INTEGERS else "string")
    for n in schemas.ARRIVAL_NAMES if not n.startswith("timing_")
]
PREDICTION_DDL = _ddl(_PREDICTION_TOP + [("timing", _ddl([(k, "string") for k in schemas.TIMING_KEYS]))])
# One line object of a status response and one element of its ``lineStatuses``.
STATUS_LINE_DDL = _ddl([
    ("id", "string"), ("name", "string"), ("modeName", "string"), ("created", "string"),
    ("lineStatuses", "array<variant>"),
])
STATUS_ELEMENT_DDL = _ddl([
    ("statusSeverity", "bigint"), ("statusSeverityDescription", "string"), ("reason", "string"),
])
STOP_DDL = _ddl([("naptanId", "string"), ("commonName", "string"), ("lat", "double"), ("lon", "double"),
                 ("placeType", "string")])
CATALOG_LINE_DDL = _ddl([("id", "string")])

# Ingest defaults of an arrival message: the two integers become 0 and every
# other field but ``id`` becomes ''.
ARRIVAL_INT_DEFAULT = 0
ARRIVAL_TEXT_DEFAULT = ""


# Text fields whose decimal numbers keep their JSON text (10.0 stays "10.0").
_TEXT_NAMES = sorted(
    {n for fields in (schemas.ARRIVAL_FIELDS, schemas.STATUS_FIELDS, schemas.STOP_FIELDS) for n, t in fields
     if t not in (schemas.L, schemas.D)} | set(schemas.TIMING_KEYS))
# A quote inside a JSON string follows a backslash, so this matches field names only.
_DECIMAL_TEXT = (r'(?<!\\)("(?:' + "|".join(map(re.escape, _TEXT_NAMES)) + r')"\s*:\s*)'
                 r'(-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))(?=\s*[,}])')
# The quote ends a field's name; without it, the seconds of an instant would match as well.
_DECIMAL = r'"\s*:\s*-?\d+[.eE]'
# A longer body is split into its elements while it is read; a VARIANT's size is limited.
PARSED_AT_ONCE = 16 * 1024 * 1024
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def _closed(body: Column) -> Column:
    """The body as the first of two array elements.  JSON parsers ignore what follows a
    value; here the second element, the body's own hash, is only found if nothing does."""
    return F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]"))


def _exact(body: Column) -> Column:
    """The body with decimal numbers quoted where a text field has one."""
    # Most bodies hold no decimal number at all, which a short pattern tells fast.
    return F.when(body.rlike(_DECIMAL), F.regexp_replace(body, _DECIMAL_TEXT, '$1"$2"')).otherwise(body)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or NULL when it is not exactly one JSON value."""
    def parsed(exact: Column) -> Column:
        return _once(F.try_parse_json(_closed(exact)), lambda v: F.when(
            F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(exact), F.try_variant_get(v, "$[0]", "variant")))

    return _once(_exact(body), parsed)


def elements(body: Column, parsed: Column | None = None) -> Column:
    """The elements of a body that is a JSON array, of any size, else NULL.

    ``parsed`` is the body's :func:`parse_body` where it is at hand.  A single element
    too large for a VARIANT fails the job, so that it isn't taken for bad input.
    """
    exact = _exact(body)
    ends = F.get(F.from_json(_closed(exact), "array<string>", _STRICT), 1) == F.xxhash64(exact).cast("string")
    too_large = F.when(F.ltrim(body).startswith("["), F.raise_error(F.lit("a response holds an element too large to parse")))
    split = F.when(ends, F.coalesce(F.from_json(exact, "array<variant>", _STRICT), too_large.cast("array<variant>")))
    whole = as_array(parse_body(body) if parsed is None else parsed)
    return F.when(F.octet_length(body) <= PARSED_AT_ONCE, whole).otherwise(split)


def as_array(v: Column) -> Column:
    """The elements of a JSON array, or NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_struct(v: Column, ddl: str) -> Column:
    """The value as a struct of the given fields, or NULL when it is not a JSON object."""
    return F.try_variant_get(v, "$", ddl)


def explode_objects(arr: Column, ddl: str) -> Column:
    """``posexplode`` of a VARIANT array with every element cast to the struct ``ddl``.

    The cast happens inside the array, before the explode, so each element is
    cast once; non-object elements become NULL and keep their position.
    """
    return F.posexplode(F.transform(arr, lambda x: as_struct(x, ddl)))


def ingest_arrivals(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat 26-field arrival rows, one per prediction object of each arrivals response.

    Bodies that are not JSON arrays give nothing; non-object elements are skipped
    but still counted in ``pos``.  ``id`` stays NULL when missing; the two
    integers default to 0 (fractions truncated toward zero) and the other text
    fields to ''.  Instants stay text as sent.  ``carry`` names response columns to keep.
    """
    keep = ["response_id", *carry]
    arrivals = responses.where(F.col("feed") == "arrivals")
    p = arrivals.select(*keep, explode_objects(elements(F.col("body")), PREDICTION_DDL).alias("pos", "p"))
    p = p.where(F.col("p").isNotNull())
    out = [F.col("response_id"), F.col("pos").cast("int").alias("pos")]
    for name in schemas.ARRIVAL_NAMES:
        src = F.col(f"p.timing.{name[len('timing_'):]}") if name.startswith("timing_") else F.col(f"p.`{name}`")
        if name == "id":
            out.append(src.alias(name))
        elif name in schemas.ARRIVAL_INTEGERS:
            out.append(F.coalesce(src, F.lit(ARRIVAL_INT_DEFAULT).cast("bigint")).alias(name))
        else:
            out.append(F.coalesce(src, F.lit(ARRIVAL_TEXT_DEFAULT)).alias(name))
    return p.select(*out, *[F.col(c) for c in carry])


def status_lines(body: str = "body", parsed: str = "v") -> Column:
    """The lines of a parsed status response; a lone line object counts as one line."""
    v = F.col(parsed)
    return F.coalesce(elements(F.col(body), v), F.when(is_object(v), F.array(v)))


def ingest_line_status(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One 7-field row per status of each line in the line-status responses.

    A lone line object counts as a one-element array.  ``line_pos`` indexes the
    line in the array and ``status_pos`` the status in its ``lineStatuses``
    (nulls counted).  A line without statuses gives no row and a status always
    stays with its own line.  A missing reason becomes 'No disruptions'.
    ``carry`` names response columns to keep.
    """
    keep = ["response_id", *carry]
    r = with_parsed(responses.where(F.col("feed") == "line_status"), "body", "v")
    per_line = r.select(*keep, explode_objects(status_lines(), STATUS_LINE_DDL).alias("line_pos", "line"))
    per_line = per_line.where(F.col("line").isNotNull())
    per_status = per_line.select(
        *keep, "line_pos", "line",
        explode_objects(F.col("line.lineStatuses"), STATUS_ELEMENT_DDL).alias("status_pos", "st"),
    ).where(F.col("st").isNotNull())
    return per_status.select(
        "response_id", F.col("line_pos").cast("int"), F.col("status_pos").cast("int"),
        F.col("line.id").alias("id"), F.col("line.name").alias("name"), F.col("line.modeName").alias("modeName"),
        F.col("st.statusSeverity").alias("statusSeverity"),
        F.col("st.statusSeverityDescription").alias("statusSeverityDescription"),
        default_reason(F.col("st.reason")).alias("reason"),
        F.col("line.created").alias("created"),
        *[F.col(c) for c in carry],
    )


def stop_listings(responses: DataFrame) -> DataFrame:
    """Every stop object of the successful stop-list responses, with the capture
    (``poll_id``) and the listing's rank (``fetched_at``, ``response_id``, ``pos``)."""
    ok = responses.where((F.col("feed") == "stop_points") & (F.col("status_code") == 200))
    keep = ["poll_id", "fetched_at", "response_id"]
    stops = ok.select(*keep, explode_objects(elements(F.col("body")), STOP_DDL).alias("pos", "s"))
    return stops.where(F.col("s").isNotNull()).select(*keep, "pos", "s.*")


def ingest_stop_points(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One 5-field row per stop and capture (``poll_id``) from the successful stop-list responses.

    A stop listed by several lines of a capture keeps the listing of the earliest
    response (by ``fetched_at``, then ``response_id``), then the lowest position.
    ``carry`` names columns of :func:`stop_listings` to keep.
    """
    first = keep_one(
        stop_listings(responses), ["poll_id", "naptanId"],
        [F.col("fetched_at"), F.col("response_id"), F.col("pos")], "min",
    )
    return first.select("poll_id", *schemas.STOP_NAMES, *carry)


def line_catalog(responses: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` lines of every catalogue response, by position in the response.

    ``line_id`` is the element's ``id`` as text (a number becomes its JSON text);
    non-object elements keep their position with a NULL id.
    """
    cat = responses.where(F.col("feed") == "line_catalog").select(
        "response_id", F.slice(elements(F.col("body")), 1, n).alias("lines")
    )
    exploded = cat.select("response_id", F.posexplode("lines").alias("pos", "line_v"))
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        as_struct(F.col("line_v"), CATALOG_LINE_DDL).getField("id").alias("line_id"),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The responses that give no rows, with the first reason that applies.

    ``status``: a stop list not answered with 200.  ``invalid_json``: not exactly one
    JSON value.  ``wrong_shape``: neither an array nor, for line statuses, an object.
    ``empty``: no element, or for feeds of objects none that gives a row.
    """
    feed, v, lines = F.col("feed"), F.col("v"), F.col("lines")
    r = with_parsed(responses.where(feed.isin("line_catalog", "arrivals", "line_status", "stop_points")), "body", "v")
    r = r.select("*", F.when(feed == "line_status", status_lines()).otherwise(elements(F.col("body"), v)).alias("lines"))
    statuses = "struct<lineStatuses: array<variant>>"
    has_status = F.exists(lines, lambda line: F.coalesce(F.exists(
        as_struct(line, statuses).getField("lineStatuses"),
        lambda s: as_struct(s, STATUS_ELEMENT_DDL).isNotNull()), F.lit(False)))
    usable = (F.when(feed == "line_catalog", F.size(lines) > 0).when(feed == "line_status", has_status)
              .otherwise(F.exists(lines, is_object)))
    reason = (F.when((feed == "stop_points") & ~F.col("status_code").eqNullSafe(F.lit(200)), "status")
              .when(v.isNull() & lines.isNull(), "invalid_json").when(lines.isNull(), "wrong_shape")
              .when(~usable, "empty"))
    return r.select("response_id", "feed", "line_id", "poll_id", "status_code", "fetched_at",
                    reason.alias("reason")).where(F.col("reason").isNotNull())


def _messages(rows: DataFrame, topic: str, names: list[str], keep) -> DataFrame:
    return rows.select(
        *[F.col(k) for k in keep],
        F.lit(topic).alias("topic"),
        json_text(F.struct(*[F.col(f"`{n}`") for n in names])).alias("value"),
    )


def arrival_messages(arrivals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The arrivals-topic message of each ingested arrival: its 26 fields as one JSON
    object, NULL fields written as JSON null.  ``keep`` columns are carried along."""
    return _messages(arrivals, schemas.ARRIVALS_TOPIC, schemas.ARRIVAL_NAMES, keep)


def status_messages(statuses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The line-status-topic message of each status row (7 fields)."""
    return _messages(statuses, schemas.STATUS_TOPIC, schemas.STATUS_NAMES, keep)


def stop_messages(stops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stop-points-topic message of each stop row (5 fields)."""
    return _messages(stops, schemas.STOPS_TOPIC, schemas.STOP_NAMES, keep)


def message_fields(value: Column, topic: str) -> Column:
    """The fields of a message that this module encoded, as a struct; instants stay text."""
    kinds = {schemas.L: "bigint", schemas.D: "double"}
    return F.from_json(value, ", ".join(f"`{n}` {kinds.get(t, 'string')}" for n, t in schemas.FIELDS_OF_TOPIC[topic]))


# --- decoding landed messages -----------------------------------------------------

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID")


def integer_ok(field: Column) -> Column:
    """True when a JSON field is missing, null or an integer that fits 64 bits."""
    kind = F.schema_of_variant(field)
    return field.isNull() | kind.isin(*_INTEGER_KINDS)


def number_ok(field: Column) -> Column:
    """True when a JSON field is missing, null or any JSON number."""
    kind = F.schema_of_variant(field)
    return field.isNull() | kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def with_parsed(df: DataFrame, column: str = "value", name: str = "__json") -> DataFrame:
    """Add ``name``: ``column`` parsed once into a VARIANT (NULL when not JSON).

    The parse is the output of a one-row generator, so every later check reads
    the parsed value instead of Catalyst inlining - and repeating - the parse
    into each filter and field that uses it.
    """
    return df.select("*", F.explode(F.array(parse_body(F.col(column)))).alias(name))


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str, ddl_type: str = "variant") -> Column:
    """One field of a parsed object by exact name, cast to ``ddl_type`` (NULL if it does not fit)."""
    return F.try_variant_get(v, f"$['{name}']", ddl_type)


def decode_fields(v: Column, fields: list[tuple[str, object]]):
    """Decode a parsed message (a VARIANT) into its fields.

    Returns ``(struct_column, ok_column)``: the fields by exact name (text fields
    keep a non-string scalar as its JSON text, instants stay text), and whether
    the value is a JSON object whose integer fields hold JSON integers or null
    and whose double fields hold JSON numbers or null.  Each field is a direct
    lookup in the parsed value, cheap enough to repeat wherever a check needs it.
    """
    ok = is_object(v)
    out = []
    for n, t in fields:
        if t == schemas.L:
            ok = ok & integer_ok(field(v, n))
            out.append(field(v, n, "bigint").alias(n))
        elif t == schemas.D:
            ok = ok & number_ok(field(v, n))
            out.append(field(v, n, "double").alias(n))
        else:
            out.append(field(v, n, "string").alias(n))
    return F.struct(*out), ok


def decode_arrival_messages(messages: DataFrame) -> DataFrame:
    """The 26 fields of every arrivals-topic message that is a JSON object with
    integer fields holding JSON integers or null; instants stay text."""
    m = with_parsed(messages.where(F.col("topic") == schemas.ARRIVALS_TOPIC))
    st, ok = decode_fields(F.col("__json"), schemas.ARRIVAL_FIELDS)
    m = m.select(
        "msg_partition", "msg_offset", st.alias("m"), ok.alias("ok")
    )
    return m.where("ok").select("msg_partition", "msg_offset", *[F.col(f"m.`{n}`").alias(n) for n in schemas.ARRIVAL_NAMES])


# Reference SQL (DuckDB JSON functions) of the ingest jobs over api_responses.
LINE_CATALOG_SQL = """
WITH c AS (
  SELECT response_id, body FROM api_responses
  WHERE feed = 'line_catalog' AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT response_id, body, unnest(range(0, least(CAST(json_array_length(body) AS BIGINT), 100))) AS i FROM c
)
SELECT response_id, CAST(i AS INTEGER) AS pos,
       CASE WHEN json_type(json_extract(body, '$[' || i || ']')) = 'OBJECT'
            THEN json_extract_string(json_extract(body, '$[' || i || ']'), '$.id') END AS line_id
FROM e
"""

_ARRIVAL_TEXT_SQL = ",\n".join(
    f"       coalesce(json_extract_string(el, '$.{n}'), '') AS \"{n}\""
    if not n.startswith("timing_") and n not in schemas.ARRIVAL_INTEGERS and n != "id"
    else f"       coalesce(json_extract_string(el, '$.timing.{n[len('timing_'):]}'), '') AS \"{n}\""
    if n.startswith("timing_")
    else f"       coalesce(CAST(trunc(TRY_CAST(json_extract_string(el, '$.{n}') AS DOUBLE)) AS BIGINT), 0) AS \"{n}\""
    if n in schemas.ARRIVAL_INTEGERS
    else f"       json_extract_string(el, '$.{n}') AS \"{n}\""
    for n in schemas.ARRIVAL_NAMES
)

INGEST_ARRIVALS_SQL = f"""
WITH c AS (
  SELECT response_id, body FROM api_responses
  WHERE feed = 'arrivals' AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT response_id, body, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i FROM c
), o AS (
  SELECT response_id, i, json_extract(body, '$[' || i || ']') AS el FROM e
)
SELECT response_id, CAST(i AS INTEGER) AS pos,
{_ARRIVAL_TEXT_SQL}
FROM o WHERE json_type(el) = 'OBJECT'
"""

INGEST_LINE_STATUS_SQL = """
WITH c AS (
  SELECT response_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN body
              WHEN json_type(body) = 'OBJECT' THEN '[' || body || ']' END AS lines
  FROM api_responses WHERE feed = 'line_status' AND json_valid(body)
), l AS (
  SELECT response_id, lines, unnest(range(0, CAST(json_array_length(lines) AS BIGINT))) AS lp
  FROM c WHERE lines IS NOT NULL
), lo AS (
  SELECT response_id, lp, json_extract(lines, '$[' || lp || ']') AS line FROM l
), s AS (
  SELECT response_id, lp, line, json_extract(line, '$.lineStatuses') AS sts FROM lo
  WHERE json_type(line) = 'OBJECT' AND json_type(json_extract(line, '$.lineStatuses')) = 'ARRAY'
), se AS (
  SELECT response_id, lp, line, sts, unnest(range(0, CAST(json_array_length(sts) AS BIGINT))) AS sp FROM s
), so AS (
  SELECT response_id, lp, sp, line, json_extract(sts, '$[' || sp || ']') AS st FROM se
)
SELECT response_id, CAST(lp AS INTEGER) AS line_pos, CAST(sp AS INTEGER) AS status_pos,
       json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.modeName') AS "modeName",
       CAST(trunc(TRY_CAST(json_extract_string(st, '$.statusSeverity') AS DOUBLE)) AS BIGINT) AS "statusSeverity",
       json_extract_string(st, '$.statusSeverityDescription') AS "statusSeverityDescription",
       coalesce(json_extract_string(st, '$.reason'), 'No disruptions') AS reason,
       json_extract_string(line, '$.created') AS created
FROM so WHERE json_type(st) = 'OBJECT'
"""

INGEST_STOP_POINTS_SQL = """
WITH c AS (
  SELECT response_id, poll_id, fetched_at, body FROM api_responses
  WHERE feed = 'stop_points' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT response_id, poll_id, fetched_at, body,
         unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS i FROM c
), o AS (
  SELECT response_id, poll_id, fetched_at, i, json_extract(body, '$[' || i || ']') AS el FROM e
), s AS (
  SELECT poll_id, json_extract_string(el, '$.naptanId') AS "naptanId",
         json_extract_string(el, '$.commonName') AS "commonName",
         TRY_CAST(json_extract_string(el, '$.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(el, '$.lon') AS DOUBLE) AS lon,
         json_extract_string(el, '$.placeType') AS "placeType",
         row_number() OVER (PARTITION BY poll_id, json_extract_string(el, '$.naptanId')
                            ORDER BY fetched_at, response_id, i) AS rn
  FROM o WHERE json_type(el) = 'OBJECT'
)
SELECT poll_id, "naptanId", "commonName", lat, lon, "placeType" FROM s WHERE rn = 1
"""

REJECTED_RESPONSES_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS shape,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS arr FROM api_responses
  WHERE feed IN ('line_catalog', 'arrivals', 'line_status', 'stop_points')
), e AS (
  SELECT *, CASE WHEN feed = 'line_catalog' THEN coalesce(json_array_length(arr) > 0, FALSE)
    WHEN feed = 'arrivals' THEN response_id IN (SELECT response_id FROM ({INGEST_ARRIVALS_SQL}))
    WHEN feed = 'line_status' THEN response_id IN (SELECT response_id FROM ({INGEST_LINE_STATUS_SQL}))
    ELSE coalesce(len(list_filter(json_extract(arr, '$[*]'), lambda x: json_type(x) = 'OBJECT')) > 0, FALSE) END AS usable
  FROM r
)
SELECT response_id, feed, line_id, poll_id, status_code, fetched_at,
       CASE WHEN feed = 'stop_points' AND status_code <> 200 THEN 'status' WHEN shape IS NULL THEN 'invalid_json'
            WHEN shape <> 'ARRAY' AND (feed <> 'line_status' OR shape <> 'OBJECT') THEN 'wrong_shape' ELSE 'empty' END AS reason
FROM e WHERE (feed = 'stop_points' AND status_code <> 200) OR shape IS NULL OR NOT usable
"""

BATCH_COUNTS_SQL = f"""
SELECT topic, poll_id, count(*) AS n FROM (
  SELECT 'arrivals-feed' AS topic, r.poll_id FROM ({INGEST_ARRIVALS_SQL}) a JOIN api_responses r USING (response_id)
  UNION ALL
  SELECT 'line-status-feed' AS topic, r.poll_id FROM ({INGEST_LINE_STATUS_SQL}) s JOIN api_responses r USING (response_id)
  UNION ALL
  SELECT 'stop-points-feed' AS topic, poll_id FROM ({INGEST_STOP_POINTS_SQL}) p
) GROUP BY topic, poll_id
"""


def _decode_field_sql(name: str, typ) -> str:
    text = f"json_extract_string(value, '$.\"{name}\"')"
    return f"CAST({text} AS BIGINT) AS \"{name}\"" if typ == schemas.L else f"{text} AS \"{name}\""


def _integer_ok_sql(name: str) -> str:
    kind = f"json_type(value, '$.\"{name}\"')"
    return f"({kind} IS NULL OR {kind} IN ('NULL', 'BIGINT', 'UBIGINT'))"


DECODE_ARRIVAL_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, {", ".join(_decode_field_sql(n, t) for n, t in schemas.ARRIVAL_FIELDS)}
FROM feed_messages
WHERE topic = '{schemas.ARRIVALS_TOPIC}'
  AND CASE WHEN coalesce(json_valid(value), FALSE) AND json_type(value) = 'OBJECT'
           THEN coalesce({" AND ".join(_integer_ok_sql(n) for n in schemas.ARRIVAL_INTEGERS)}, FALSE)
           ELSE FALSE END
"""
