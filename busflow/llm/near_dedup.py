"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document's set holds its runs of five words.  Its signature has 64 minima of 16
bits; two signatures are as far apart as the number of minima in which they differ.
Of two sets with a similarity of 0.75, 16 minima differ on average, with a standard
deviation of 3.5, so ``MAX_DISTANCE`` = 30 lies four deviations above.

The join is a multi-index one.  A signature is cut into 16 chunks of four minima.  If
two signatures differ in at most 30 minima, then by the pigeonhole principle the first
chunk is equal or one of the other 15 differs in one minimum at most.  So documents
meet in a bucket for the whole first chunk and in four buckets for each other chunk,
each of which leaves out one minimum.  No pair within the distance is missed.

The sets of a bucket gather round its centre, the set that comes first in a fixed random
order.  Gatherings are compared in blocks of bounded size, on the full sets, and a block
returns only as many links as it takes to connect its similar sets.  So a group of many
alike documents gives links in proportion to its size, not to its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.components import connected_components
from busflow.llm.keys import document_key
from busflow.llm.stored import stored
from busflow.llm.words import by_bytes, mix, shingle_hashes, word_hashes
from busflow.session import ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
MINIMA = 64
CHUNKS = 16
MAX_DISTANCE = 30
BLOCK = 1024

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SPREAD = np.uint32(0x9E3779B1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    hashes, bounds = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _digests(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers that identify a set, for the sets that begin at ``starts``."""
    spread = mix(members)
    return np.stack([np.add.reduceat(spread, starts), np.bitwise_xor.reduceat(mix(spread + np.uint64(1)), starts)], axis=1)


def describe_sets(texts: pa.Array) -> pa.Array:
    """Size, digest and signature of every text's set; an empty set has no digest and no signature."""
    parts = []
    for part in by_bytes(texts):
        sets = shingle_sets(part)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        digests, signatures = [None] * len(sets), [None] * len(sets)
        if len(full):
            members = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            short = (members >> np.uint64(32)).astype(np.uint32)
            minima = np.stack([np.minimum.reduceat(short * factor, starts) for factor in _FACTORS], axis=1)
            values = ((minima * _SPREAD) >> np.uint32(16)).astype(np.uint16)
            for i, digest, signature in zip(full, _digests(members, starts), np.ascontiguousarray(values).view(np.int64)):
                digests[i], signatures[i] = digest.tobytes(), signature
        parts.append(pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "signature"]))
    return pa.concat_arrays(parts)


def link_block(block: pa.Table) -> pa.Table:
    """Links that connect the similar sets of one block, at most one fewer than it has sets.

    ``part`` of a row tells which half of the block a set belongs to.  Rows of one
    block pair compare the halves with each other; if there is only one half, all sets.
    Common members are counted through a list of the sets that hold each member, so
    similarities are exact.
    """
    digests, part = block["digest"].to_pylist(), block["part"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["members"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(member, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(member))
    starts = np.concatenate([[0], ends[:-1]])
    group = np.arange(len(sets))
    one_half = part.min() == part.max()
    links = []
    for i, own in enumerate(np.split(member, np.cumsum(sizes)[:-1])):
        if (not one_half and part[i] == part.max()) or (group == group[i]).all():
            continue
        shared = own[ends[own] - starts[own] > 1]
        if not len(shared):
            continue
        common = np.bincount(np.concatenate([holders[starts[m]:ends[m]] for m in shared]), minlength=len(sets))
        alike = 100 * common >= MIN_SIMILARITY_PERCENT * (sizes + sizes[i] - common)
        if not one_half:
            alike &= part != part[i]
        for j in np.flatnonzero(alike & (group != group[i])):
            if group[j] != group[i]:
                links.append((digests[i], digests[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def buckets(signature: Column) -> Column:
    """The buckets a signature falls into: chunk by chunk, with every error that the distance allows."""
    found = [F.xxhash64(F.lit(-1), F.get(signature, F.lit(0)))]
    for chunk in range(1, CHUNKS):
        for left_out in range(4):
            kept = ~(0xFFFF << (16 * left_out))
            kept = kept if kept >= -(1 << 63) else kept + (1 << 64)
            found.append(F.xxhash64(F.lit(4 * chunk + left_out), F.get(signature, F.lit(chunk)).bitwiseAND(F.lit(kept))))
    return F.array(*found)


def link_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents that links connect, directly or through others.

    Returns for every row ``doc_id``, ``key`` (see ``document_key``), ``n_shingles``
    (the size of its set), ``component_id`` (the lowest id in its group) and ``kept``
    (true for the document that stands for the group).  A text with fewer than five
    words has its whole sequence as its only shingle.  A text without words, or a null
    one, has an empty set and is linked with nothing.  Equal sets are always linked.
    Among equal ids the lowest key is kept; rows equal in id and text share a result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    described = stored(rows.select(
        "doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.arrow_udf(describe_sets, "struct<n_shingles:bigint,digest:binary,signature:array<bigint>>")("text").alias("set"),
    ).select("doc_id", "key", "set.*"), "described-documents")

    # Copies are one node from here on, so a group of equal texts costs no more than one text.
    nodes = described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "key")).alias("lowest"), F.first("signature").alias("signature"))
    nodes = stored(nodes.withColumn("short", F.xxhash64("digest")), "distinct-sets")
    probes = nodes.select("short", F.explode(buckets(F.col("signature"))).alias("bucket"))
    shared = probes.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(probes.join(shared, "bucket").join(nodes, "short").select("bucket", "digest"), "shared-buckets")

    # All sets of a bucket gather round its centre, so two sets that share a bucket share a centre.
    order = F.struct(F.xxhash64("digest", F.lit(0)), "digest")
    centres = members.groupBy("bucket").agg(F.min(order)["digest"].alias("centre"))
    around = stored(members.join(centres, "bucket").select("centre", "digest").distinct(), "centres")
    set_of = F.arrow_udf(_described_members, "struct<digest:binary,members:binary>")
    wanted = around.select("digest").distinct().join(nodes, "digest").select("lowest.key")
    keyed = rows.withColumn("key", document_key(F.col("doc_id"), F.col("text")))
    sets = stored(keyed.join(wanted, "key").dropDuplicates(["key"]).select(
        set_of("text").alias("set")).select("set.*"), "compared-sets")

    # A large gathering is cut into blocks, and each pair of blocks is a task's work of bounded size.
    sizes = around.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks")).cast("int")
    dealt = around.join(sizes, "centre").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("centre", "digest", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    links = pairs.join(sets, "digest").groupBy("centre", "low", "high").applyInArrow(link_block, "a binary, b binary")
    groups = connected_components(links)

    placed = described.join(groups, F.col("digest") == F.col("node"), "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("root", "digest", "key").alias("group"))
    lowest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept_key"))
    return placed.join(lowest, "group").select(
        "doc_id", "n_shingles", "component_id", (F.col("key") == F.col("kept_key")).alias("kept"), "key")


def _described_members(texts: pa.Array) -> pa.Array:
    """Digest and sorted shingle hashes of every text."""
    digests, members = [], []
    for part in by_bytes(texts):
        for found in shingle_sets(part):
            digests.append(_digests(found, np.array([0]))[0].tobytes() if len(found) else None)
            members.append(found.tobytes())
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(members, pa.binary())], ["digest", "members"])
