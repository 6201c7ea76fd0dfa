"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform name used when a prediction carries none.
DEFAULT_PLATFORM = "other"
# Reason used when a line status carries none.
DEFAULT_REASON = "No disruptions"

_MICROS_PER_MINUTE = 60_000_000


def default_platform(c: Column) -> Column:
    """NULL becomes 'other'; an empty name stays empty."""
    return F.coalesce(c, F.lit(DEFAULT_PLATFORM))


def default_reason(c: Column) -> Column:
    """A missing reason becomes 'No disruptions'."""
    return F.coalesce(c, F.lit(DEFAULT_REASON))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes elapsed from start to end, truncated toward zero; NULL if either is NULL.

    00:00:50 to 00:02:10 is 1 minute and the reverse is -1.
    """
    span = F.unix_micros(end) - F.unix_micros(start)
    return (F.signum(span) * F.floor(F.abs(span) / _MICROS_PER_MINUTE)).cast("long")


def truncate_to(grain: str, ts: Column) -> Column:
    """Truncate an instant to the start of its UTC day, hour, ... (``date_trunc``)."""
    return F.date_trunc(grain, ts)


def json_text(c: Column) -> Column:
    """Encode a struct as one JSON object, writing NULL fields as JSON null."""
    return F.to_json(c, {"ignoreNullFields": "false"})
