"""Keep one row per key, chosen by a rank.

One primitive serves all four deduplications of the pipeline: earliest reading
per prediction, latest status per line, one copy per stop, and the first
listing of a stop within a capture.  A rank is a list of columns compared in
order; ``pick`` says whether the smallest or the largest rank wins.

Batch plans use ``row_number`` over a window filtered to the first row.
Catalyst turns that filter into a partial per-partition top-1
(``WindowGroupLimit``) before the shuffle, so a hot key - the NULL prediction id
can hold a large share of the history - sends at most one row per map
partition across the network.  Streaming plans cannot use ``row_number``; they
use ``min_by``/``max_by`` over a struct of the row, which Spark keeps as
aggregation state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rank__"


def rank_nulls_first(c: str) -> list[Column]:
    """Rank terms that order ``c`` ascending with NULL before every value."""
    return [F.col(c).isNotNull(), F.col(c)]




def keep_one(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], pick: str = "min") -> DataFrame:
    """Keep, for every distinct key (NULL keys form one group), the row with the
    smallest (``pick='min'``) or largest (``pick='max'``) rank.

    The rank must make rows of one key distinct, or the choice among rows that
    tie is left to Spark.  Output columns are the input's.
    """
    order = F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)])
    order = order.asc() if pick == "min" else order.desc()
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_one_aggregate(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], pick: str = "min") -> DataFrame:
    """Same result as :func:`keep_one`, as a grouped aggregate.

    Works on streaming DataFrames, where the winning row of every key is kept as
    state and replaced when a better-ranked row arrives later.  The rank struct
    is never NULL, so a NULL rank value competes instead of being skipped.
    """
    cols = df.columns
    order = F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)])
    row = F.struct(*[F.col(c) for c in cols])
    chooser = F.min_by if pick == "min" else F.max_by
    grouped = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        chooser(row, order).alias("__row")
    )
    return grouped.select(*[F.col(f"__row.{c}").alias(c) for c in cols])
