"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and normaliser settings are read
here and rebuilt as a tokenizer: a unigram model from the scores, or merges ranked by score,
with byte fallback for characters without a piece.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.word_cache import WordIds, gather
from busflow.llm.words import by_bytes, utf8
from busflow.session import ship_package

SPACE = "▁"
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0
    while at < len(data):
        tag, at = _number(data, at)
        if tag & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a model file says; ``pieces`` are (text, score, kind) in the order of their ids."""

    pieces: list[tuple[str, float, int]]
    kind: int
    dummy_prefix: bool
    squeeze_spaces: bool
    charsmap: bytes

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)), normalizer.get(2, b""))

    def tokenizer(self):
        """The same model in the tokenizers library, for texts whose spaces are already marked."""
        from tokenizers import Tokenizer, models

        ids = {text: i for i, (text, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, piece in enumerate(self.pieces) if piece[2] == UNKNOWN)
        fallback = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            model = models.Unigram([(text, score) for text, score, _ in self.pieces], unk_id=unknown, byte_fallback=fallback)
        elif self.kind == MERGES:
            usable = {text: score for text, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
            splits = [(-score, ids[text], text[:i], text[i:]) for text, score in usable.items()
                      for i in range(1, len(text)) if text[:i] in usable and text[i:] in usable]
            model = models.BPE(ids, [(a, b) for *_, a, b in sorted(splits)], unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError(f"models of kind {self.kind} are neither unigram models nor merges")
        return Tokenizer(model)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Texts as the model reads them, with plain spaces; null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.charsmap:
            from tokenizers import normalizers

            rule = normalizers.Precompiled(self.charsmap)
            texts = pa.array([rule.normalize_str(t) for t in texts.to_pylist()], pa.large_string())
        texts = pc.replace_substring(texts, SPACE, " ")
        if self.squeeze_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " +", " "), " ")
        return texts

    def marked(self, texts: pa.Array) -> pa.Array:
        """Normalised texts with the space that the model puts before each one."""
        texts = self.normalize(texts)
        if not self.dummy_prefix:
            return texts
        return pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))

    def lone_bytes(self) -> np.ndarray:
        """ASCII characters that stand in no piece with others, so that texts can be cut around them."""
        joined = {c for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED) and len(text) > 1 for c in text}
        return np.array([i < 128 and chr(i) not in joined and i != 32 for i in range(256)])

    def cuts_at_spaces(self) -> bool:
        """Whether no piece has a space after another character."""
        return not any(SPACE in text.lstrip(SPACE) for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED))


class PieceEncoder:
    """Encodes and decodes batches with a model; words are encoded once and remembered."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.lone = self.model.lone_bytes()
        self.at_spaces = self.model.cuts_at_spaces()
        self.words = WordIds(self._encode)
        texts = [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(SPACE, " ").encode()
                 for text, _, kind in self.model.pieces]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_lengths = np.array([len(t) for t in texts])
        self.byte_starts = np.cumsum(self.byte_lengths) - self.byte_lengths

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([w.replace(" ", SPACE) for w in words], add_special_tokens=False)]

    def _spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of text that no piece crosses: words with the spaces before them, and lone characters."""
        data, offsets = utf8(self.model.marked(texts))
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        if self.at_spaces and len(data):
            space, lone = data == 32, self.lone[data]
            begins[1:-1] |= (space[1:] & ~space[:-1]) | lone[1:] | lone[:-1]
        edges = np.flatnonzero(begins)
        return data, edges[:-1], edges[1:], np.searchsorted(edges, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text."""
        return self.encode_and_check(texts)[0]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, with the space that the model puts before a text."""
        ids = np.asarray(ids, np.int64)
        return gather(self.bytes, self.byte_starts[ids], self.byte_lengths[ids]).tobytes()

    def encode_and_check(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of every text, and whether they decode to the text as the model reads it."""
        lists, same = [], []
        for part in by_bytes(texts):
            data, starts, ends, bounds = self._spans(part)
            ids, lengths = self.words.of_spans(data, starts, ends)
            bounds = np.concatenate([[0], np.cumsum(lengths)])[bounds]
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))))
            offsets = utf8(self.model.marked(part))[1]
            sizes = self.byte_lengths[ids]
            decoded = gather(self.bytes, self.byte_starts[ids], sizes)
            ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            if np.array_equal(ends, offsets) and np.array_equal(decoded, data):
                same.append(np.ones(len(part), bool))
            else:
                same.append(np.array([np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in
                                      zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:])], bool))
        return pa.concat_arrays(lists), pa.array(np.concatenate(same))


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def piece_ids(documents: DataFrame, model: bytes, text: str = "text") -> Column:
    """Ids of each text of ``documents`` under the model file content ``model``, as an array column.

    A null or empty text has no ids.  Special strings such as ``<s>`` are ordinary text.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(shared.value).encode(texts)

    return encode(documents[text])


def round_trip(documents: DataFrame, model: bytes, text: str = "text") -> Column:
    """Ids of each text and whether decoding them gives the normalised text back, as a struct column."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids:array<int>,same:boolean>")
    def check(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(encoder(shared.value).encode_and_check(texts)), ["ids", "same"])

    return check(documents[text])
