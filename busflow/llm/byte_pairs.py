"""Byte-level byte-pair ids of whole texts, with long texts encoded in parallel.

A text is first split into pre-tokens (words with the space before them, numbers, other
signs, white space), and each one is encoded by itself.  A long text is cut into chunks
that overlap.  Each is split on its own, from an arbitrary place, so its first pre-tokens
can be wrong; but where a chunk and the one before it have a boundary in common, both split
alike from there on.  The chunks are joined at these places and then encoded, each in a
task of its own.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from pyspark.sql.window import Window

from busflow.llm.word_cache import WordIds, encode_texts, gather
from busflow.llm.words import utf8
from busflow.session import ship_package

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
SURE_CHARS = 3  # a boundary this far from the end of a chunk holds whatever follows
OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]


@functools.cache
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every character.

    The encoding library itself says which is which, so both agree on the version of Unicode.
    """
    import tiktoken

    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        kinds[_characters(found.decode_bytes(found.encode_ordinary(every)))] = kind
    return kinds


def _characters(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


def pre_token_starts(text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in ``text``, an array of characters.

    ``begins`` are the places where texts begin; no pre-token reaches over them.  Runs of
    one kind of characters are pre-tokens.  A single space goes to the word after it, other
    white space before a word stands alone, and so do contractions such as ``'re``.
    """
    size = len(text)
    kind = character_kinds()[text]
    first = np.zeros(size + 4, bool)
    first[begins[begins < size]] = True
    first[size:] = True
    starts = first.copy()
    starts[1:size] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(starts[1:size] & ~first[1:size] & (kind[:-1] == SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[text[after_space - 1] == 32]] = False
    room = np.concatenate([text, np.zeros(4, text.dtype)])
    marks = np.flatnonzero((text == ord("'")) & starts[:size])
    for short in CONTRACTIONS:
        found = marks
        for i, letter in enumerate(short[1:], 1):
            found = found[(room[found + i] == ord(letter)) & ~first[found + i]]
        starts[found + 1] = False
        starts[found + len(short)] = True
    return np.flatnonzero(starts[:size])


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, first and last byte of every pre-token, each text's pre-tokens)."""
    data, offsets = utf8(texts)
    leads = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every character
    starts = leads[pre_token_starts(_characters(data.tobytes()), np.searchsorted(leads, offsets[:-1]))]
    return data, starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, offsets)


class BytePairs:
    """Encodes and decodes by a rank file: a line for each token, its bytes in base64 and its id."""

    def __init__(self, ranks: bytes):
        import tiktoken

        known = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        # The pattern takes a whole pre-token, as it is split already.
        self.encoding = tiktoken.Encoding("pre-tokens", pat_str="(?s:.+)", mergeable_ranks=known, special_tokens={})
        self.words = WordIds(lambda words: [self.encoding.encode_ordinary(w) for w in words])
        tokens = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            tokens[i] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                 for ids, bounds in encode_texts(texts, self.words, _spans)]
        return pa.concat_arrays(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


@functools.lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


@F.arrow_udf(ArrayType(StringType()))
def _chunks(texts: pa.Array) -> pa.Array:
    """Every text in chunks that reach ``OVERLAP_CHARS`` into the next one."""
    cut = lambda t: [t[i:i + CHUNK_CHARS + OVERLAP_CHARS] for i in range(0, len(t), CHUNK_CHARS)]
    return pa.array([cut(text.as_py()) for text in texts], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(IntegerType()))
def _starts(texts: pa.Array) -> pa.Array:
    """Where a text's pre-tokens start, as far as what follows the text can't change that.

    Starts after white space are left out: before a cut there, the white space would be split otherwise.
    """
    found = []
    for text in texts:
        characters = _characters(text.as_py().encode())
        starts = pre_token_starts(characters, np.zeros(1, int))
        starts = starts[(starts == 0) | (character_kinds()[characters[starts - 1]] != SPACE)]
        found.append(starts[starts <= len(characters) - SURE_CHARS].astype(np.int32))
    return pa.array(found, pa.list_(pa.int32()))


def stitched(texts: DataFrame) -> DataFrame:
    """Cut the texts of ``texts`` (``key``, ``text``) where pre-tokens begin: ``key``, ``part``, ``text``.

    The parts of a key, in order, make up its text, and splitting each by itself gives the
    pre-tokens of the whole.  Chunks without a common boundary stay together with all that
    follow them; that takes a pre-token longer than the overlap.
    """
    chunks = texts.select("key", F.posexplode(_chunks("text")).alias("chunk", "text")).repartition("key", "chunk")
    split = chunks.withColumn("starts", _starts("text"))
    edges = split.select(
        "key", "chunk", "text", F.filter("starts", lambda s: s < OVERLAP_CHARS).alias("head"),
        F.transform(F.filter("starts", lambda s: s >= CHUNK_CHARS), lambda s: s - CHUNK_CHARS).alias("tail"))
    in_order = Window.partitionBy("key").orderBy("chunk")
    common = lambda one, other: F.array_min(F.array_intersect(one, other))
    joined = edges.select(
        "key", "chunk", "text", F.when(F.col("chunk") == 0, 0).otherwise(common(F.lag("tail").over(in_order), F.col("head"))).alias("start"),
        common(F.col("tail"), F.lead("head").over(in_order)).alias("next"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lost = F.max(F.col("start").isNull()).over(so_far)
    last = F.lead("chunk").over(in_order).isNull()
    # A chunk whose start is lost adds what lies beyond the chunk before it.
    start = F.when(lost, 0).otherwise(F.col("start"))
    end = F.when(last, F.char_length("text")).when(F.col("next").isNull() | lost, CHUNK_CHARS).otherwise(F.col("next") + CHUNK_CHARS)
    placed = joined.select("key", "chunk", F.substring("text", start + 1, end - start).alias("text"), F.when(~lost, F.col("chunk")).alias("own"))
    part = F.coalesce("own", F.max("own").over(so_far))
    parts = placed.select("key", part.alias("part"), F.struct("chunk", "text").alias("piece")).groupBy("key", "part").agg(
        F.array_sort(F.collect_list("piece")).alias("pieces"))
    return parts.select("key", "part", F.array_join("pieces.text", "").alias("text"))


def byte_pair_ids(documents: DataFrame, ranks: bytes, carry: list[str], text: str = "text") -> DataFrame:
    """``ids`` of each text of ``documents`` under the content ``ranks`` of a rank file.

    Returns every row once, with ``row``, a struct of the columns named in ``carry``.  A null
    or empty text has no ids.  Special strings such as ``<|endoftext|>`` are ordinary text.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return byte_pairs(shared.value).encode(texts)

    rows = documents.select(F.struct(*[documents[c] for c in carry]).alias("row"), documents[text].alias("text"))
    is_long = F.coalesce(F.char_length("text") > CHUNK_CHARS, F.lit(False))
    short = rows.where(~is_long).select("row", encode("text").alias("ids"))
    long = rows.where(is_long).withColumn("key", F.unhex(F.sha2("text", 256)))
    parts = stitched(long.select("key", "text").dropDuplicates(["key"])).repartition("key", "part")
    coded = parts.select("key", F.struct("part", encode("text").alias("ids")).alias("part"))
    whole = coded.groupBy("key").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return short.unionAll(long.select("row", "key").join(whole, "key").select("row", F.flatten("parts.ids").alias("ids")))


def decoded(ids: DataFrame, ranks: bytes, column: str = "ids") -> Column:
    """The bytes that each list of ids in ``ids`` stands for."""
    ship_package(ids.sparkSession)
    shared = ids.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([byte_pairs(shared.value).decode(one.values.to_numpy(zero_copy_only=False)) for one in lists], pa.binary())

    return decode(ids[column])
