"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

Words and their first letters are hashed to rows of an embedding table, so that inflected
and compound forms share what is learnt of their stem.  Filters over one, two and three words run
along the whole text, the strongest response of each filter is kept, and a logistic layer
turns these into a score.  Thresholds for a verdict are calibrated by language; the score
itself never sees the language.

Every labelled text is learnt from.  They are dealt over tasks, each of which trains the shared
weights further on its own texts; the mean of what the tasks have learnt is where the next
round begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.training import labelled_texts, summed
from busflow.llm.words import by_bytes, hash_spans, utf8, word_spans
from busflow.session import ship_package

# Labelled texts, and their characters, that one task trains on.
TEXTS_OF_TASK = 4_000
CHARS_OF_TASK = 16_000_000
BUCKETS = 1 << 16
PREFIX_BYTES = (5, 7)
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 3
LEAST_STEPS = 90
BATCH = 64
MIN_OF_LANGUAGE = 30
CUTS = np.linspace(0.02, 0.98, 49)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(embedding rows of every word: its own and those of its beginnings, offsets by text).

    A word that is no longer than a beginning has row 0 in its place.  Each text is
    followed by padding (row 0), so filters have room in short and empty texts.
    """
    data, offsets = utf8(texts)
    starts, ends = word_spans(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    pad = max(WIDTHS)
    spaced = bounds + pad * np.arange(len(bounds))
    rows = np.zeros((spaced[-1], 1 + len(PREFIX_BYTES)), np.int32)
    places = np.arange(len(starts)) + pad * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rows[places, 0] = hash_spans(data, starts, ends) % np.uint64(BUCKETS - 1) + np.uint64(1)
    for column, size in enumerate(PREFIX_BYTES, 1):
        longer = ends - starts > size
        begins = starts[longer]
        rows[places[longer], column] = hash_spans(data, begins, begins + size) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return rows, spaced


def texts_with_words(texts: pa.Array, label: np.ndarray) -> np.ndarray:
    """How many texts of either label hold a word of each embedding row."""
    found, first = np.zeros((2, BUCKETS)), 0
    for part in by_bytes(texts):
        rows, bounds = word_rows(part)
        for text in range(len(part)):
            found[label[first + text], np.unique(rows[bounds[text]:bounds[text + 1]])] += 1
        first += len(part)
    return found


@dataclass
class TextConvolution:
    """The classifier's weights, by name, and its thresholds by language."""

    weights: dict[str, np.ndarray]
    thresholds: dict[str, float] = field(default_factory=dict)

    def _responses(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The strongest response of each filter in each text."""
        embedded = sum(self.weights["words"][column] for column in rows.T)
        strongest, all_responses = [], {}
        for width in WIDTHS:
            # Padding parts the texts, so a filter that starts in one never reaches the next.
            kernel = self.weights[f"filters{width}"]
            n = len(rows) - width + 1
            response = sum(embedded[k:k + n] @ kernel[k] for k in range(width))
            all_responses[width] = response
            strongest.append(np.maximum.reduceat(response, bounds[:-1], axis=0))
        return np.concatenate(strongest, axis=1), all_responses

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.empty(0)
        pooled, _ = self._responses(rows, bounds)
        return np.tanh(pooled) @ self.weights["output"] + self.weights["bias"][0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        found = [self.logits(*word_rows(part)) for part in by_bytes(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -40, 40)))

    def _slopes(self, rows: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the logistic loss, in which a text counts by the ``weight`` of its label; they pass
        through the strongest responses only."""
        pooled, responses = self._responses(rows, bounds)
        active = np.tanh(pooled)
        error = (1 / (1 + np.exp(-(active @ self.weights["output"] + self.weights["bias"][0]))) - label) * weight[label] / len(label)
        slopes = {name: np.zeros_like(value) for name, value in self.weights.items()}
        slopes["output"], slopes["bias"] = active.T @ error, np.array([error.sum()])
        back = error[:, None] * self.weights["output"] * (1 - active**2)
        for number, width in enumerate(WIDTHS):
            kernel = self.weights[f"filters{width}"]
            for text in range(len(label)):
                end = min(bounds[text + 1], len(responses[width]))
                at = bounds[text] + responses[width][bounds[text]:end].argmax(0)
                own = back[text, number * FILTERS:(number + 1) * FILTERS]
                for k in range(width):
                    words = rows[at + k]
                    slopes[f"filters{width}"][k] += (self.weights["words"][words].sum(1) * own[:, None]).T
                    np.add.at(slopes["words"], words, (own[:, None] * kernel[k].T)[:, None])
        slopes["words"][0] = 0
        return slopes

    @classmethod
    def begin(cls, texts_with: np.ndarray, count: np.ndarray, seed: int = 0) -> TextConvolution:
        """The weights before training, from :func:`texts_with_words` and the number of texts of either label.

        The first embedding dimension starts as the log-odds of meeting the word in a toxic
        text, which tells the strongest responses apart from the beginning.
        """
        random = np.random.default_rng(seed)
        words = random.normal(0, 0.05, (BUCKETS, DIMENSIONS))
        words[:, 0] = np.log((texts_with[1] + 4) / (count[1] + 8)) - np.log((texts_with[0] + 4) / (count[0] + 8))
        words[0] = 0
        weights = {"words": words, "output": random.normal(0.3, 0.05, FILTERS * len(WIDTHS)), "bias": np.array([-2.0])}
        for width in WIDTHS:
            kernel = random.normal(0, 0.1, (width, DIMENSIONS, FILTERS))
            kernel[:, 0] += 0.5 / width
            weights[f"filters{width}"] = kernel
        return cls(weights)

    def train(self, texts: pa.Array, label: np.ndarray, passes: int, weight: np.ndarray = np.ones(2), seed: int = 0) -> None:
        """Go through the texts ``passes`` times, by Adam steps on small batches."""
        random = np.random.default_rng(seed)
        rows, bounds = word_rows(texts)
        # Only the words met here can change, so the steps are taken on a smaller table; padding stays row 0.
        present = np.zeros(BUCKETS, bool)
        present[0] = present[rows] = True
        met, rows, words = np.flatnonzero(present), (np.cumsum(present) - 1)[rows], self.weights["words"]
        self.weights["words"] = words[met]
        memory = {name: np.zeros((3, *value.shape)) for name, value in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = random.permutation(len(label))
            for first in range(0, len(order), BATCH):
                chosen = order[first:first + BATCH]
                part = np.concatenate([rows[bounds[i]:bounds[i + 1]] for i in chosen])
                part_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])
                step += 1
                for name, slope in self._slopes(part, part_bounds, label[chosen], weight).items():
                    # In place, as new arrays of this size take longer than the arithmetic.
                    mean, square, change = memory[name]
                    mean *= 0.9
                    mean += np.multiply(slope, 0.1, out=change)
                    square *= 0.99
                    slope *= slope
                    square += np.multiply(slope, 0.01, out=change)
                    np.sqrt(np.divide(square, 1 - 0.99**step, out=change), out=change)
                    change += 1e-6
                    np.divide(mean, change, out=change)
                    change *= 0.01 / (1 - 0.9**step)
                    self.weights[name] -= change
        words[met] = self.weights["words"]
        self.weights["words"] = words

    @classmethod
    def fit(cls, texts: pa.Array, label: np.ndarray, seed: int = 0) -> TextConvolution:
        """Train on texts at hand."""
        model = cls.begin(texts_with_words(texts, label), np.bincount(label, minlength=2), seed)
        model.train(texts, label, passes_over(len(label)), seed=seed)
        return model

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def set_flat(self, row: np.ndarray) -> None:
        ends = np.cumsum([value.size for value in self.weights.values()])
        self.weights = {name: part.reshape(value.shape) for (name, value), part in zip(self.weights.items(), np.split(row, ends[:-1]))}

    def weigh(self, sampled_share: float, share: float) -> None:
        """Correct the scores of a model fitted where ``sampled_share`` of the texts were toxic, for a corpus with ``share``."""
        if 0 < sampled_share < 1 and 0 < share < 1:
            self.weights["bias"] += np.log(share / (1 - share)) - np.log(sampled_share / (1 - sampled_share))

    def calibrate(self, texts: pa.Array, label: np.ndarray, language: list[str | None]) -> None:
        """Set the thresholds by texts at hand."""
        reached = np.searchsorted(CUTS, self.score(texts), "right")
        self.set_thresholds(zip(language, label, reached, np.ones(len(label), int)))

    def set_thresholds(self, counts: Iterable[tuple]) -> None:
        """Set each language's threshold where both labels are told apart best; rare languages share one.

        ``counts`` are ``(language, label, how many of CUTS the score reaches, texts)``.
        """
        found: dict[str, np.ndarray] = {"": np.zeros((2, len(CUTS) + 1))}
        for language, label, reached, texts in counts:
            for name in {"", language or ""}:
                found.setdefault(name, np.zeros((2, len(CUTS) + 1)))[label, min(reached, len(CUTS))] += texts

        def best(of_label: np.ndarray) -> float:
            if not of_label.sum(1).all():
                return 0.5
            clean, toxic = np.cumsum(of_label, 1)[:, :-1] / of_label.sum(1, keepdims=True)  # shares below each cut
            right = 1 - toxic + clean
            return float(CUTS[np.flatnonzero(right == right.max())].mean())

        self.thresholds = {name: best(n) for name, n in found.items() if not name or n.sum() >= MIN_OF_LANGUAGE}


def passes_over(texts: int) -> int:
    """How often to go through so many texts: few are gone through more often, or the weights would hardly leave their start."""
    return max(EPOCHS, -(-LEAST_STEPS // max(-(-texts // BATCH), 1)))


def _text_and_label(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return pa.concat_arrays(table["text"].cast(pa.large_string()).chunks), table["label"].to_numpy().astype(np.int64)


def _trained(texts: DataFrame, model: TextConvolution, tasks: int, passes: int, weight: np.ndarray, seed: int) -> np.ndarray:
    """The mean of the weights after every task has trained ``model`` on its share of the texts.

    The weights of a word are averaged over the tasks that met it, by its texts there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    size, n_words = model.flat().size, model.weights["words"].size

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        batches = list(batches)
        if sum(b.num_rows for b in batches):
            own, (text, label) = TextConvolution(dict(shared.value.weights)), _text_and_label(batches)
            own.weights = {name: value.copy() for name, value in own.weights.items()}
            own.train(text, label, passes, weight, seed)
            met = np.repeat(texts_with_words(text, label).sum(0), DIMENSIONS)
            share = np.concatenate([met, np.full(size - n_words, float(len(label)))])
            yield np.concatenate([(own.flat() - shared.value.flat()) * share, share])

    dealt = texts.repartition(tasks, "order").sortWithinPartitions("order", "text", "label")
    moved, share = np.split(summed(dealt.select("text", "label"), train, 2 * size), 2)
    shared.unpersist()
    return model.flat() + moved / np.maximum(share, 1)


def fit_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> TextConvolution:
    """Train and calibrate on every labelled document.

    Without labels of both kinds, scores say little and every threshold is 0.5.
    """
    ship_package(documents.sparkSession)
    texts = labelled_texts(documents, labels, "toxic", may_learn)
    found = {r["label"]: r for r in texts.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.char_length("text")).alias("chars")).collect()}
    count = np.array([found[label]["n"] if label in found else 0 for label in (0, 1)])
    total = int(count.sum())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            if batch.num_rows:
                yield texts_with_words(*_text_and_label([batch])).ravel()

    model = TextConvolution.begin(summed(texts.select("text", "label"), count_words, 2 * BUCKETS).reshape(2, BUCKETS), count)
    if total:
        tasks = max(-(-total // TEXTS_OF_TASK), -(-sum(r["chars"] or 0 for r in found.values()) // CHARS_OF_TASK))
        # Both labels weigh alike in training, so a rare one is learnt as well.
        weight = total / 2 / np.maximum(count, 1)
        rounds = 1 if tasks == 1 else EPOCHS
        passes = -(-passes_over(total // tasks) // rounds)
        for number in range(rounds):
            model.set_flat(_trained(texts, model, tasks, passes, weight, number))
        model.weigh(0.5, count[1] / total)
    reached = F.width_bucket(toxicity_score(texts, model), F.lit(CUTS[0]), F.lit(1.0), F.lit(len(CUTS)))
    model.set_thresholds(texts.select("lang", "label", reached.cast("int").alias("reached")).groupBy("lang", "label", "reached").count().collect())
    return model


def toxicity_score(documents: DataFrame, model: TextConvolution, text: str = "text") -> Column:
    """The score of each whole text of ``documents``; null and empty texts score alike, as texts without words."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(documents[text])


def language_threshold(model: TextConvolution, language: Column) -> Column:
    """The score from which a text in ``language`` counts as toxic."""
    known = F.create_map(*[F.lit(v) for pair in model.thresholds.items() for v in pair])
    return F.coalesce(F.try_element_at(known, F.coalesce(language, F.lit(""))), F.lit(model.thresholds[""]))
