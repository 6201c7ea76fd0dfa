"""Quality rules for documents: counts over the whole text, and a line labeller.

A linear-chain conditional random field marks every line of a text as content or
boilerplate.  Its state scores come from what the line looks like, its transition
scores from how labels follow each other; Viterbi decoding finds the best sequence
for the whole text.  The share of characters on content lines decides whether a
document stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.training import labelled_sample
from busflow.llm.words import by_bytes, hash_spans, mix, utf8, word_spans
from busflow.session import ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2_000

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "base_failed:boolean,content_share:double,kept:boolean>")


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS = _flags(b"#*$%&|<>")
_SHOUTS = _flags(b"!?")
_UPPER = _flags(bytes(range(65, 91)))
_DIGITS = _flags(b"0123456789")
_FINAL = _flags(b".!?:;\"'")
_FIRST_BYTES = np.ones(256, bool)
_FIRST_BYTES[0x80:0xC0] = False

FEATURES = 9


@dataclass
class Lines:
    """The lines of a batch of texts: offsets by text, and one row of features a line."""

    bounds: np.ndarray
    features: np.ndarray
    chars: np.ndarray


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each span are flagged."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: does its text hold it earlier; does its text hold it twice or more."""
    own = mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, twice = np.zeros(len(own), bool), np.zeros(len(own), bool)
    earlier[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return earlier, twice


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts of every text, and its lines with their features."""
    data, offsets = utf8(texts)
    n = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    word_bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(word_bounds)
    word_doc = np.repeat(np.arange(n), n_words)
    hashes = hash_spans(data, starts, ends, lower=False)

    repeated = np.zeros(len(starts) + 2, bool)
    if len(starts) > 2:
        windows = mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        whole = np.flatnonzero(word_doc[:-2] == word_doc[2:])
        again = whole[_repeats(windows[whole], word_doc[whole])[1]]
        for k in range(3):
            repeated[again + k] = True

    # A text of k line breaks has k + 1 lines; an empty text has one empty line.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    n_lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    line_bounds = np.concatenate([[0], np.cumsum(n_lines)])
    line_doc = np.repeat(np.arange(n), n_lines)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    words = last - first
    full = np.flatnonzero(words > 0)
    duplicate = np.zeros(len(words), bool)
    duplicate[full] = _repeats(hash_spans(data, line_starts[full], line_ends[full], lower=False), line_doc[full])[0]

    first_bytes = _FIRST_BYTES[data]
    word_char_sums = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(_between(first_bytes, starts, ends), out=word_char_sums[1:])
    symbols = _between(_SYMBOLS[data], line_starts, line_ends)
    chars = word_char_sums[last] - word_char_sums[first]
    some = np.maximum(chars, 1)
    repeat_sums = np.concatenate([[0], np.cumsum(repeated[:len(starts)])])
    ends_well = np.zeros(len(words), bool)
    ends_well[full] = _FINAL[data[ends[last[full] - 1] - 1]]
    features = np.stack([
        np.ones(len(words)),
        np.minimum(symbols / some * 5, 1),
        np.minimum(_between(_SHOUTS[data], line_starts, line_ends) / some * 5, 1),
        _between(_UPPER[data], line_starts, line_ends) / some,
        _between(_DIGITS[data], line_starts, line_ends) / some,
        ends_well,
        duplicate,
        (repeat_sums[last] - repeat_sums[first]) / np.maximum(words, 1),
        np.minimum(words, 20) / 20,
    ], axis=1)
    by_doc = lambda values: np.bincount(line_doc, values, n).astype(np.int64)
    counts = {
        "n_words": n_words,
        "word_chars": by_doc(chars),
        "n_symbols": by_doc(symbols),
        "n_dup_lines": by_doc(duplicate),
        "n_repeat_words": np.bincount(word_doc[repeated[:len(starts)]], minlength=n),
    }
    return counts, Lines(line_bounds, features, chars)


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """The first lines of all texts, their second lines, and so on; longest texts first."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    return [firsts[:k] + t for t, k in enumerate(active)]


@dataclass
class LineField:
    """A linear-chain conditional random field over lines; label 1 is content."""

    states: np.ndarray  # features x 2
    moves: np.ndarray  # from label x to label

    @classmethod
    def fit(cls, lines: Lines, content: np.ndarray, rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> LineField:
        """Maximise the likelihood of the labels ``content`` (0 or 1 for every line) by Adam steps."""
        field = cls(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
        steps, n = _steps(lines.bounds), max(len(content), 1)
        truth = np.eye(2)[content]
        seen = np.zeros((2, 2))
        for rows in steps[1:]:
            np.add.at(seen, (content[rows - 1], content[rows]), 1)
        memory = np.zeros((2, FEATURES + 2, 2))
        for step in range(1, rounds + 1):
            state, move = field._expected(lines.features, steps)
            slope = np.concatenate([lines.features.T @ (truth - state), seen - move]) / n
            slope -= ridge * np.concatenate([field.states, field.moves])
            memory[0] = 0.9 * memory[0] + 0.1 * slope
            memory[1] = 0.99 * memory[1] + 0.01 * slope**2
            change = rate * (memory[0] / (1 - 0.9**step)) / (np.sqrt(memory[1] / (1 - 0.99**step)) + 1e-8)
            field = cls(field.states + change[:-2], field.moves + change[-2:])
        return field

    def _expected(self, features: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every line, and expected counts of label pairs (forward-backward)."""
        score = np.exp(np.clip(features @ self.states, -30, 30))
        move = np.exp(self.moves)
        ahead, back, pairs = score.copy(), np.ones_like(score), np.zeros((2, 2))
        for t, rows in enumerate(steps):
            if t:
                ahead[rows] *= ahead[rows - 1] @ move
            ahead[rows] /= ahead[rows].sum(1, keepdims=True)
        for rows in reversed(steps[1:]):
            onward = score[rows] * back[rows]
            both = ahead[rows - 1][:, :, None] * move * onward[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            back[rows - 1] = onward @ move.T
            back[rows - 1] /= back[rows - 1].sum(1, keepdims=True)
        state = ahead * back
        return state / state.sum(1, keepdims=True), pairs

    def decode(self, lines: Lines) -> np.ndarray:
        """The likeliest label sequence of every text (Viterbi); content wins ties."""
        best = lines.features @ self.states
        came = np.zeros(best.shape, np.int8)
        steps = _steps(lines.bounds)
        for rows in steps[1:]:
            options = best[rows - 1][:, :, None] + self.moves
            came[rows] = np.where(options[:, 1] >= options[:, 0], 1, 0)
            best[rows] += options.max(1)
        label = (best[:, 1] >= best[:, 0]).astype(np.int8)
        for rows in reversed(steps[1:]):
            label[rows - 1] = came[rows, label[rows]]
        return label


def fit_line_field(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the line labeller on at most ``rows`` documents; their lines take the document's quality label."""
    sample = labelled_sample(documents, labels, "quality", rows)
    _, lines = measure(sample["text"].combine_chunks())
    content = np.repeat(sample["label"].to_numpy().astype(np.int64), np.diff(lines.bounds))
    return LineField.fit(lines, content)


def judge(texts: pa.Array, field: LineField) -> pa.Array:
    """Counts, content share and verdict of every text."""
    parts = []
    for part in by_bytes(texts):
        counts, lines = measure(part)
        content = np.where(field.decode(lines) == 1, lines.chars, 0)
        doc = np.repeat(np.arange(len(part)), np.diff(lines.bounds))
        share = np.bincount(doc, content, len(part)) / np.maximum(counts["word_chars"], 1)
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        columns = counts | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}
        parts.append(pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns)))
    return pa.concat_arrays(parts)


def line_quality(documents: DataFrame, field: LineField, text: str = "text") -> Column:
    """The verdict on each text of ``documents``, as a struct column (see ``RESULT``).

    A null or empty text has no words, fails the base rules and isn't kept.
    Equal texts get equal verdicts; other columns don't matter.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(RESULT)
    def verdict(texts: pa.Array) -> pa.Array:
        return judge(texts, field)

    return verdict(documents[text])
