"""Vectors of whole numbers made from embedding columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_steps(vector: Column, steps: int, offset: int = 0) -> Column:
    """``floor(steps * entry) + offset`` of every entry, as an array of long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("bigint") + offset)
