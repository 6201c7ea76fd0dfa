"""Token ids in files that give any single token without decoding its neighbours.

Ids are stored as directly addressable codes.  Level 0 holds the lowest eight bits of every
id, and a bitmap tells which ids continue; level 1 holds the next eight bits of those, and so
on.  A directory of ranks counts the set bits before every 512th one, so the place of an id in
the next level follows from one directory entry and a few bytes of the bitmap.

A file set is a Parquet table with one row a document, in ascending order of ids over all
files.  Its columns are ``place`` (the order; the upper bits number the file), ``doc_id``,
``n_tokens`` and ``levels``.
"""

from __future__ import annotations

import functools
import json
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busflow.llm.word_cache import WordIds, encode_texts
from busflow.llm.words import utf8, word_spans
from busflow.session import ship_package

RANK_BITS = 512
WORDS_PER_LINE = 100
_FILE_BITS = 33
LEVELS = "array<struct<codes:binary,more:binary,ranks:binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of one document's ids."""
    levels = []
    while True:
        rest = ids >> np.uint32(8)
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32))[:-1]])
        last = not more.any()
        levels.append({"codes": ids.astype(np.uint8).tobytes(), "more": b"" if last else bits.tobytes(),
                       "ranks": b"" if last else before.astype(np.uint32).tobytes()})
        if last:
            return levels
        ids = rest[more]


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a document."""
    ids = np.frombuffer(levels[0]["codes"], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for depth, level in enumerate(levels[1:], 1):
        more = np.unpackbits(np.frombuffer(levels[depth - 1]["more"], np.uint8), count=len(at), bitorder="little")
        at = at[more.astype(bool)]
        ids[at] |= np.frombuffer(level["codes"], np.uint8).astype(np.uint32) << np.uint32(8 * depth)
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The id at position ``i`` of a document, read from one entry of each level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][i] << (8 * depth)
        if not level["more"] or not level["more"][i // 8] >> (i % 8) & 1:
            return value
        entry = i // RANK_BITS
        rank = int.from_bytes(level["ranks"][4 * entry:4 * entry + 4], "little")
        bits = int.from_bytes(level["more"][entry * RANK_BITS // 8:i // 8 + 1], "little")
        i = rank + (bits & ((1 << (i - entry * RANK_BITS)) - 1)).bit_count()
    return value


def _runs(word: str) -> int:
    """1 for letters alone, 2 for letters and then punctuation, 0 for any other word."""
    if word.isalpha():
        return 1
    return 2 if word.rstrip(string.punctuation).isalpha() else 0


class WordEncoder:
    """Lists of ids of words, encoded many words to a line where their ids can be told apart.

    Some tokenizers mark the last id of every run of letters or of other characters.  A line
    of words with one or two runs each then splits at these marks.  Every word has at least
    its own runs, so a line with as many marks as runs has no word with more; any other line
    is encoded word by word, as are all words of tokenizers without marks.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.marked[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.by_line = self.marked[self._ids(["a."])[0]].sum() == 2

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, words: list[str]) -> list[list[int]]:
        if not self.by_line:
            return self._ids(words)
        runs = [_runs(w) for w in words]
        out: list = [None] * len(words)
        known = [i for i, n in enumerate(runs) if n]
        lines = [known[i:i + WORDS_PER_LINE] for i in range(0, len(known), WORDS_PER_LINE)]
        for line, ids in zip(lines, self._ids([" ".join([words[i] for i in line]) for line in lines])):
            last = np.cumsum([runs[i] for i in line])
            marks = np.flatnonzero(self.marked[ids]) + 1
            if len(marks) == last[-1]:
                first = 0
                for i, end in zip(line, marks[last - 1].tolist()):
                    out[i] = ids[first:end]
                    first = end
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._ids([words[i] for i in rest])):
            out[i] = ids
        return out


@functools.cache
def _words(tokenizer_json: str) -> WordIds:
    return WordIds(WordEncoder(tokenizer_json))


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    starts, ends = word_spans(data, offsets)
    return data, starts, ends, np.searchsorted(starts, offsets)


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it and write the files to ``path``.

    ``tokenizer_json`` is the content of a tokenizer file of the tokenizers library whose
    tokens never span white space.  A null text is empty and has the end id alone.  Null ids
    come first; documents with equal ids keep a fixed order once they are written.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(f"struct<n_tokens:bigint,levels:{LEVELS}>")
    def encode(texts: pa.Array) -> pa.Array:
        sizes, levels = [], []
        end = np.array([end_id], np.uint32)
        for ids, bounds in encode_texts(texts, _words(tokenizer_json), _spans):
            for first, last in zip(bounds[:-1], bounds[1:]):
                sizes.append(last - first + 1)
                levels.append(pack(np.concatenate([ids[first:last], end])))
        kind = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(levels, pa.list_(kind))], ["n_tokens", "levels"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    placed = ordered.select(F.monotonically_increasing_id().alias("place"), "doc_id", encode("text").alias("coded"))
    placed.select("place", "doc_id", "coded.*").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, over all files.  The checksum is that
    of the decoded ids as little-endian 32-bit numbers.
    """
    ship_package(spark)

    @F.arrow_udf("bigint")
    def checksum(levels: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(unpack(one.as_py()).astype("<u4").tobytes()) for one in levels], pa.int64())

    files = spark.read.parquet(path).select(
        "place", "doc_id", "n_tokens", checksum("levels").alias("ids_crc32"), F.shiftright("place", _FILE_BITS).alias("file"))
    counts = spark.read.parquet(path).groupBy(F.shiftright("place", _FILE_BITS).alias("file")).agg(F.sum("n_tokens").alias("n"))
    # One row a file, so running sums over all of them are small work.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return files.join(offsets, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
