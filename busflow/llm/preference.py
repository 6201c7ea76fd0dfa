"""Quality scores learnt from preferences between documents (a Bradley-Terry model).

A document's score is a weighted sum of its features.  The chance that one document is
preferred to another is the logistic function of the difference of their scores, so weights
follow from pairs by logistic loss on feature differences.  A quantile of the scores, set by
the share of poor documents, is the threshold between poor and good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.line_quality import measure
from busflow.llm.stored import stored
from busflow.llm.training import summed
from busflow.llm.words import by_bytes
from busflow.session import ship_package

# Documents among which pairs are made.
BLOCK = 20_000
# Weight of the penalty on large weights, a pair.
PENALTY = 1e-3
MAX_STEPS = 25


def features(texts: pa.Array) -> np.ndarray:
    """One row of features a text: shares of what was counted, and what its lines look like."""
    counts, lines = measure(texts)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))
    by_line = np.stack([np.bincount(doc, column * lines.chars, len(texts)) / chars for column in lines.features.T[1:]], axis=1)
    n_lines = np.diff(lines.bounds)
    whole = np.stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / words, np.minimum(counts["n_symbols"] / words, 1),
        counts["n_dup_lines"] / n_lines, counts["n_repeat_words"] / words, np.log1p(words / n_lines)], axis=1)
    return np.concatenate([by_line, whole], axis=1)


@dataclass
class Preference:
    """Feature weights with the scaling they were learnt in, and the threshold on scores."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, poor_share: float) -> Preference:
        """Learn from the features of a few documents; without both labels all scores are equal."""
        middle, spread = rows.mean(0) if len(rows) else np.zeros(rows.shape[1]), rows.std(0) + 1e-6 if len(rows) else np.ones(rows.shape[1])
        model = cls(middle, spread, np.zeros(rows.shape[1]))
        if len(np.unique(good)) < 2:
            return model
        difference = model.pairs(rows, good)
        model.weights = learn(lambda weights: pair_sums(difference, weights), rows.shape[1])
        score = np.sort(model.raw(rows))
        reached = max(int(np.ceil(poor_share * len(score) - 1e-9)), 1)
        model.threshold = float(score[reached - 1:reached + 1].mean())  # the last score of the poor share and the first beyond it
        return model

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -5, 5)

    def pairs(self, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Feature differences of pairs of a good and a poor document; every document is in one at least."""
        better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
        if not len(better) or not len(worse):
            return np.zeros((0, rows.shape[1]))
        turn, scaled = np.arange(max(len(better), len(worse))), self.scaled(rows)
        return scaled[better[turn % len(better)]] - scaled[worse[turn % len(worse)]]

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality from 0 to 1; 0.5 is the threshold."""
        found = np.concatenate([self.raw(features(part)) for part in by_bytes(texts)])
        return 1 / (1 + np.exp(-np.clip(found - self.threshold, -40, 40)))


def pair_sums(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, their logistic loss, its gradient and its curvature, in one array."""
    margin = difference @ weights
    surprise = 1 / (1 + np.exp(np.clip(margin, -40, 40)))
    curve = (difference * (surprise * (1 - surprise))[:, None]).T @ difference
    return np.concatenate([[len(difference), np.logaddexp(0, -margin).sum()], -difference.T @ surprise, curve.ravel()])


def learn(sums: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The weights of least loss by Newton's method; ``sums`` gives :func:`pair_sums` over all pairs."""
    weights, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(MAX_STEPS):
        found = sums(weights + step)
        if not found[0]:
            return weights
        loss = found[1] / found[0] + PENALTY / 2 * np.square(weights + step).sum()
        if loss > least:  # too far
            step = step / 2
            continue
        weights, gain, least = weights + step, least - loss, loss
        if gain < 1e-7:
            break
        slope = found[2:2 + size] / found[0] + PENALTY * weights
        step = -np.linalg.solve(found[2 + size:].reshape(size, size) / found[0] + PENALTY * np.eye(size), slope)
    return weights


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit_preference(documents: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> Preference:
    """Learn from every labelled document, long ones included; so does the threshold.

    ``may_learn`` is a condition on ``doc_id`` that a row must meet, which keeps held-out rows out.
    """
    ship_package(documents.sparkSession)
    size = features(pa.array([""])).shape[1]

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = np.concatenate([features(part) for part in by_bytes(texts)])
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), size).cast(pa.list_(pa.float64()))

    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where(F.col("good").isin(0, 1))
    texts = documents.select("doc_id", "text")
    if may_learn is not None:
        known, texts = known.where(may_learn), texts.where(may_learn)
    # Features are much smaller than texts, so they are what is joined.
    rows = stored(texts.select("doc_id", measured("text").alias("features")).join(known, "doc_id").select(
        "good", "features", F.xxhash64("doc_id").alias("order")), "quality-features")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            found = _matrix(batch["features"])
            yield np.concatenate([[len(found), len(found) - np.asarray(batch["good"]).sum()], found.sum(0), np.square(found).sum(0)])

    (count, poor), total, squares = np.split(summed(rows, moments, 2 + 2 * size), [2, 2 + size])
    middle = total / max(count, 1)
    model = Preference(middle, np.sqrt(np.maximum(squares / max(count, 1) - middle ** 2, 0)) + 1e-6, np.zeros(size))
    if poor in (0, count):
        return model

    def pair(block: pa.Table) -> pa.Table:
        block = block.sort_by("order")  # the same pairs on every run
        found = model.pairs(_matrix(block["features"].combine_chunks()), block["good"].to_numpy())
        return pa.table({"difference": pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), size).cast(pa.list_(pa.float64()))})

    blocks = F.pmod("order", F.lit(-(-int(count) // BLOCK)))
    pairs = stored(rows.groupBy(blocks.alias("block")).applyInArrow(pair, "difference array<double>"), "quality-pairs")

    def sums(weights: np.ndarray) -> np.ndarray:
        return summed(pairs, lambda batches: (pair_sums(_matrix(b["difference"]), weights) for b in batches), 2 + size + size * size)

    model.weights = learn(sums, size)

    @F.arrow_udf("double")
    def raw(found: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(found)))

    scores = rows.select(raw("features").alias("score"))
    last = scores.agg(F.percentile_approx("score", float(poor / count), 1_000_000)).first()[0]
    beyond = scores.where(F.col("score") > last).agg(F.min("score")).first()[0]
    model.threshold = last if beyond is None else (last + beyond) / 2
    return model


def preference_score(documents: DataFrame, model: Preference, text: str = "text") -> Column:
    """The quality score of each whole text of ``documents``; null and empty texts score alike."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(documents[text])
