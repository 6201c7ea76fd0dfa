"""Removal of passages that documents share.

Two kinds of copies are looked for: whole texts, and runs of ``PASSAGE_WORDS`` words or
more, wherever they begin and end, in one line or over many.  Of each, every copy but the
first is removed.

A rolling hash cuts texts into chunks: a chunk begins at every word whose hash is divisible
by ``MEAN_CHUNK_WORDS``, so the same passage has the same chunks whatever stands around it.
Chunks that begin with a phrase found elsewhere are compared word by word with those at
the phrase's first place, from its first word on to the right and to the left.  What agrees is
joined over neighbouring chunks, and goes if it is long enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busflow.llm.keys import document_key, once
from busflow.llm.stored import discard, stored, stored_at
from busflow.operators.joins import fits_broadcast, sized
from busflow.session import run_dir

PASSAGE_WORDS = 50
PHRASE_WORDS = 8
MEAN_CHUNK_WORDS = 8
EDGE_WORDS = 5
# Hashes sent to every task, at most; about 100 MB.  More are joined by a shuffle.
MAX_SENT_HASHES = 5_000_000
SPACES = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    """The words of a text.  Plain replacements are several times faster than a pattern."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _merged(spans: DataFrame, touching: bool) -> DataFrame:
    """The spans (``start``, ``end``) of every key with overlapping ones made one; also ``touching`` ones, if set."""
    before = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("start") > reach if touching else F.col("start") >= reach
    numbered = spans.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1))).withColumn(
        "island", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Keys of the documents whose whole text an earlier one has."""
    place = F.struct("doc_id", "key")
    hashed = texts.where("text_hash IS NOT NULL").select("key", "doc_id", "text_hash")
    first = hashed.groupBy("text_hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return hashed.join(first, "text_hash").where(place != F.col("first")).select("key").distinct()


def chunk_starts(words: Column) -> Column:
    """Positions of the words that begin a chunk.

    A run of ``PASSAGE_WORDS`` words always holds one with the whole of its phrase: where no
    hash is divisible for as long, every word begins a chunk.
    """
    beyond = F.size(words) - PHRASE_WORDS + 1
    room = PASSAGE_WORDS - PHRASE_WORDS + 1
    marked = F.filter(F.sequence(F.lit(0), beyond - 1), lambda i: F.pmod(F.xxhash64(F.get(words, i)), F.lit(MEAN_CHUNK_WORDS)) == 0)

    def filled(marks: Column) -> Column:
        at = lambda i: F.when(i < 0, -1).otherwise(F.coalesce(F.get(marks, i), beyond))
        long_gaps = F.filter(F.sequence(F.lit(0), F.size(marks)), lambda i: at(i) - at(i - 1) > room)
        between = F.flatten(F.transform(long_gaps, lambda i: F.sequence(at(i - 1) + 1, at(i) - 1)))
        return F.when(F.size(long_gaps) == 0, marks).otherwise(F.sort_array(F.concat(marks, between)))

    return once(marked, filled)


def _chunks(words: Column) -> Column:
    """For every chunk the hash of its first phrase, where the chunk before it starts, and its own start and end."""
    def described(starts: Column) -> Column:
        return F.transform(starts, lambda at, i: F.struct(
            F.xxhash64(F.slice(words, at + 1, PHRASE_WORDS)).alias("hash"), F.when(i == 0, 0).otherwise(F.get(starts, i - 1)).alias("before"),
            at.alias("at"), F.coalesce(F.get(starts, i + 1), F.size(words)).alias("end")))

    return F.when(F.size(words) >= PASSAGE_WORDS, once(chunk_starts(words), described))


def _agreeing(one: Column, other: Column, backwards: bool = False) -> Column:
    """How many words two texts have in common from their beginning, or from their end backwards."""
    words = lambda text: F.reverse(F.split(text, " ")) if backwards else F.split(text, " ")
    pairs = F.zip_with(words(one), words(other), lambda a, b: a.eqNullSafe(b))
    count = once(pairs, lambda same: F.when(F.array_position(same, False) == 0, F.size(same)).otherwise(F.array_position(same, False) - 1))
    return F.when((one == "") | (other == ""), 0).when(one == other, F.regexp_count(one, F.lit(" ")) + 1).otherwise(count).cast("int")


def _suspect_chunks(texts: DataFrame, whole_copies: DataFrame) -> DataFrame:
    """``chunks`` of every document that begin with a phrase found elsewhere; whole copies are left out."""
    chunks = texts.join(sized(whole_copies), "key", "left_anti").select("key", F.inline("chunks"))
    again = stored(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-phrases")
    return stored(chunks.join(sized(again, MAX_SENT_HASHES), "hash", "left_semi").groupBy("key").agg(
        F.collect_set(F.struct("hash", "before", "at", "end")).alias("chunks")), "suspect-chunks")


def _passage_copies(rows: DataFrame, suspects: DataFrame) -> DataFrame:
    """Word spans of the runs of ``PASSAGE_WORDS`` or more that stand at an earlier place too."""
    def with_words(words: Column) -> Column:
        part = lambda start, end: F.slice(words, start + 1, end - start)
        return F.transform("chunks", lambda c: F.struct(
            c["hash"].alias("hash"), c["at"].alias("at"), F.array_join(part(c["before"], c["at"]), " ").alias("left"),
            F.array_join(part(c["at"], c["end"] + PHRASE_WORDS), " ").alias("right")))

    suspicious = rows.join(sized(suspects.select("key")), "key", "left_semi").join(suspects, "key")
    sent = stored(suspicious.select("key", "doc_id", F.inline(once(_words(F.col("whole")), with_words))), "chunk-words")
    place = ["doc_id", "key", "at"]
    first = sent.groupBy("hash").agg(F.min(F.struct(*place, "left", "right")).alias("first"))
    copies = sent.join(first, "hash").where(F.struct(*place) != F.struct(*[F.col(f"first.{c}") for c in place]))
    to_right = _agreeing(F.col("right"), F.col("first.right"))
    to_left = _agreeing(F.col("left"), F.col("first.left"), backwards=True)
    found = copies.select("key", "at", "first", to_right.alias("to_right"), to_left.alias("to_left")).where(F.col("to_right") >= PHRASE_WORDS)
    # In text that repeats itself, a copy can overlap the first one, which stays whole.
    own = F.when(F.col("first.key") == F.col("key"), F.col("first.at") + F.col("to_right"))
    spans = found.select("key", F.greatest(F.col("at") - F.col("to_left"), own).alias("start"), (F.col("at") + F.col("to_right")).alias("end"))
    return _merged(spans.where("end > start"), touching=True).where(F.col("end") - F.col("start") >= PASSAGE_WORDS)


def _without(text: Column, copies: Column) -> Column:
    """What remains of ``text`` without the word spans ``copies``, and what was removed."""
    def cut(parts: Column) -> Column:
        # Every part is a word with the white space before it; white space at the end is a part too.
        n_words = F.size(parts) - F.when(F.element_at(parts, -1).rlike(r"\S"), 0).otherwise(1)
        new_line = lambda i: (i == 0) | (i >= n_words) | F.coalesce(F.contains(F.get(parts, i), F.lit("\n")), F.lit(False))
        joined = lambda start, end: F.array_join(F.slice(parts, start + 1, end - start), "")
        space = lambda i: F.regexp_extract(F.coalesce(F.get(parts, i), F.lit("")), r"^\s*", 0)

        def trimmed(span: Column) -> Column:
            """The span without the few words at its edges that belong to lines of their own."""
            start, end = span["start"], span["end"]
            near = F.sequence(F.lit(0), F.lit(EDGE_WORDS))
            later = F.coalesce(F.get(F.filter(near, lambda i: new_line(start + i)), F.lit(0)), F.lit(0))
            sooner = F.coalesce(F.get(F.filter(near, lambda i: new_line(end - i)), F.lit(0)), F.lit(0))
            fits = end - start - later - sooner >= PASSAGE_WORDS
            to = F.when(fits, end - sooner).otherwise(end)
            return F.struct(F.when(fits, start + later).otherwise(start).alias("start"),
                            F.when(to >= n_words, F.size(parts)).otherwise(to).alias("end"))

        def around(spans: Column) -> Column:
            def kept(i: Column) -> Column:
                start = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
                rest = joined(start, F.coalesce(F.get(spans, i)["start"], F.size(parts)))
                gone = F.get(spans, i - 1)["start"]
                between = F.when((gone > 0) & new_line(start), space(start)).otherwise(space(gone))
                return F.when((i == 0) | (rest == ""), rest).otherwise(F.concat(between, F.ltrim(rest, F.lit(SPACES))))

            removed = F.transform(spans, lambda s: F.btrim(joined(s["start"], s["end"]), F.lit(SPACES)))
            return F.struct(F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "").alias("text"), removed.alias("removed"),
                            F.aggregate(removed, F.lit(0), lambda total, r: total + F.size(F.split(r, "\n"))).alias("removed_lines"))

        return once(F.transform(copies, trimmed), around)

    return once(F.split(text, r"(?<=\S)(?=\s)"), cut)


def remove_repeated_chunks(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the copies of shared passages removed from their texts.

    Returns ``text``, what remains of a text; ``removed``, the passages taken out in
    order; ``removed_lines``, the number of lines they stood on; and ``row``, a struct of
    the other columns.
    The copy that stays is the one in the document with the lowest id (null first),
    then the earliest.  Rows equal in id and text are one document and get the same
    result.  A null text stays null, and an empty one empty.
    """
    others = [documents[c] for c in documents.columns if c != text]
    rows = documents.select(
        documents[doc_id].alias("doc_id"), document_key(documents[doc_id], documents[text]).alias("key"),
        documents[text].alias("whole"), F.struct(*others).alias("row"))
    # Rows equal in id and text would otherwise count as copies of each other.
    path = run_dir(documents.sparkSession, "chunked-texts")
    texts = stored_at(rows.select("key", "doc_id", F.when(F.col("whole").rlike(r"\S"), F.unhex(F.md5("whole"))).alias("text_hash"),
                               once(_words(F.col("whole")), _chunks).alias("chunks")), path)
    whole_copies = stored(_whole_copies(texts), "whole-copies")
    suspects = _suspect_chunks(texts, whole_copies)
    discard(documents.sparkSession, path)
    spans = stored(whole_copies.select("key", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")).union(
        _passage_copies(rows, suspects).select("key", "start", "end")), "copies")
    copies = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("copies"))
    copies = F.broadcast(copies) if fits_broadcast(spans) else copies
    untouched = F.struct(F.col("whole").alias("text"), F.array().cast("array<string>").alias("removed"),
                         F.lit(0).alias("removed_lines"))
    result = F.when(F.col("copies").isNull(), untouched).otherwise(_without(F.col("whole"), F.col("copies")))
    return rows.join(copies, "key", "left").select("row", F.inline(F.array(result)))
