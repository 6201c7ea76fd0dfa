"""Joins of a large fact side to a dimension side whose size is checked first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.  A
# staged line or stop row is well under 200 bytes, so this bounds a broadcast
# at roughly 100 MB; larger dimensions fall back to a shuffled join, where
# adaptive execution splits skewed keys.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def sized(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast if its size is proven small, else leave the choice to the planner."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only behind a row-count check."""
    return fact.join(sized(dim, max_rows), on=on, how=how)
