"""Ready-made jobs of the text-corpus operators: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm import (
    byte_pairs, clusters, line_dedup, line_quality, mixing, near_dedup, pieces, preference, token_files, toxicity, url_rules, whitening)
from busflow.llm.vectors import is_complete, whole_steps
from busflow.session import run_dir
from busflow.sources.tables import read_table


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, content share and verdict of every document."""
    documents = read_table(spark, root, "documents")
    field = line_quality.fit_line_field(documents, read_table(spark, root, "labels"))
    judged = documents.select("doc_id", line_quality.line_quality(documents, field).alias("verdict"))
    return judged.select("doc_id", "verdict.*")


def line_dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    cleaned = line_dedup.remove_repeated_chunks(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "text", "removed", "removed_lines")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.link_documents(read_table(spark, root, "documents")).drop("key")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of its source's target size takes."""
    planned = mixing.mix_sources(read_table(spark, root, "documents"), ["doc_id"])
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda total, piece: total + piece["words"])
    return planned.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that fits each page's address, and its verdict."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.DEFAULT_RULES))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def tokenizer_file(name: str) -> Path:
    """A file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and list each document's place and checksum."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json").read_text(), end_id=1)
    return token_files.read_token_files(spark, path)


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    documents = read_table(spark, root, "documents")
    coded = pieces.round_trip(documents, tokenizer_file("piece_bpe_32k.model").read_bytes())
    return documents.select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"), "coded.ids", F.col("coded.same").alias("decodes_to_text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learnt from."""
    documents = read_table(spark, root, "documents")
    part = lambda: F.crc32(F.col("doc_id").cast("string")) % 4
    model = toxicity.fit_toxicity(documents, read_table(spark, root, "labels"), part() != 2)
    scored = documents.select("doc_id", "lang", toxicity.toxicity_score(documents, model).alias("score"))
    return scored.select(
        "doc_id", (part() == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.language_threshold(model, F.col("lang"))).alias("toxic_for_language"))


def preference_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the ids is never learnt from."""
    documents = read_table(spark, root, "documents")
    part = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    model = preference.fit_preference(documents, read_table(spark, root, "labels"), part() != 1)
    scored = documents.select("doc_id", preference.preference_score(documents, model).alias("score"))
    return scored.select("doc_id", (part() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading 16 components of every embedding, uncorrelated and of variance 1; a row a component.

    Embeddings without a vector, or with a null or non-finite entry, are left out.  Shorter
    vectors count as if they ended in zeros.
    """
    kept = read_table(spark, root, "embeddings").select("vec_id", "embedding").where(is_complete(F.col("embedding")))
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), F.lit(width) - F.size("embedding")))
    vectors = kept.select("vec_id", whole_steps(padded, 64, 1_000_000).alias("vector"))
    model = whitening.fit_whitening(vectors, components=16)
    found = vectors.select("vec_id", whitening.whitened(vectors, model).alias("found"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(model.identity_error)).alias("identity_error"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of 64 finite numbers, after five rounds from 40 hashed starts."""
    kept = read_table(spark, root, "embeddings").where(is_complete(F.col("embedding")) & (F.size("embedding") == 64))
    vectors = kept.select("vec_id", whole_steps(F.col("embedding"), 256).alias("vector"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = clusters.cluster_vectors(vectors, clusters.first_centroids(vectors, 40, order), rounds=5, carry=["vec_id"])
    # A row a cluster; 40 at most.
    sums = dict(found.rows.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    by_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.rows.select(
        "row.vec_id", "cluster", "distance", by_cluster([sums.get(k, 0) for k in range(len(names))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"), by_cluster(names, "string").alias("centroid_sha256"))


def byte_pair_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    coded = byte_pairs.byte_pair_ids(read_table(spark, root, "documents"), ranks, ["doc_id"])
    return coded.select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(coded, ranks), 256).alias("decoded_sha256"))
