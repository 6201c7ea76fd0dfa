"""Labelled documents to fit small models on: all of them, or a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.stored import stored

MAX_TRAINING_CHARS = 20_000
# Numbers that are added up together when tasks' results are summed.
PIECE = 1 << 14


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, may_learn: Column | None = None) -> DataFrame:
    """Every whole text with a ``label`` of 0 or 1, stored: ``text``, ``lang``, ``label`` and ``order``, a hash of its id.

    ``may_learn`` is a condition on ``doc_id`` that a row must meet, which keeps held-out rows out.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    if may_learn is not None:
        chosen = chosen.where(may_learn)
    found = documents.select("doc_id", "text", "lang").join(chosen, "doc_id")
    return stored(found.select("text", "lang", "label", F.xxhash64("doc_id").alias("order")), "labelled-texts")


def summed(rows: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """The sum of the arrays, ``size`` numbers each, that ``measure`` gives in every task over ``rows``."""
    schema = "piece int, task int, total array<double>"

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for found in measure(batches):
            total = found if total is None else total + found
        if total is not None:
            task = TaskContext.get().partitionId()
            for piece, first in enumerate(range(0, size, PIECE)):
                yield pa.record_batch([pa.array([piece], pa.int32()), pa.array([task], pa.int32()),
                                       pa.array([total[first:first + PIECE]], pa.list_(pa.float64()))], ["piece", "task", "total"])

    def add(found: pa.Table) -> pa.Table:
        found = found.sort_by("task")  # the same sum on every run
        total = sum(np.asarray(one.values) for one in found["total"])
        return pa.table({"piece": found["piece"][:1], "task": found["task"][:1], "total": pa.array([total], pa.list_(pa.float64()))})

    pieces = rows.mapInArrow(of_task, schema).groupBy("piece").applyInArrow(add, schema).orderBy("piece").toArrow()["total"]
    return np.concatenate([np.asarray(one.values) for one in pieces]) if len(pieces) else np.zeros(size)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, may_learn: Column | None = None) -> pa.Table:
    """At most ``rows`` labelled texts as columns ``text``, ``lang`` and ``label``, the same ones on every run.

    Rows are drawn in the order of a hash of their id, half of them from either
    label (0 and 1), so a rare label is learnt as well.  ``may_learn`` is a
    condition on ``doc_id`` that a row must meet, which keeps held-out rows out.
    Texts beyond ``MAX_TRAINING_CHARS`` characters are not learnt from, so the
    sample's size is bounded; scoring always reads whole texts.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    if may_learn is not None:
        chosen = chosen.where(may_learn)
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    half = [chosen.where(F.col("label") == value).orderBy(*order).limit(rows // 2) for value in (0, 1)]
    texts = documents.select("doc_id", "text", "lang").where(F.char_length("text").between(1, MAX_TRAINING_CHARS))
    # The sample holds at most `rows` ids, so sending it to every task is safe.
    found = texts.join(F.broadcast(half[0].unionAll(half[1])), "doc_id")
    return found.orderBy(*order, "text").limit(rows).select("text", "lang", "label").toArrow()
