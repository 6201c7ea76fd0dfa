"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the rows its predecessor kept, written as Parquet and read again, so a
stage that fails starts from stored rows.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm import jobs, line_dedup, line_quality, mixing, near_dedup, pieces
from busflow.llm.keys import document_key
from busflow.llm.stored import stored
from busflow.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts don't."""
    field = line_quality.fit_line_field(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(line_quality.line_quality(docs, field)["kept"])


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else are left out."""
    cleaned = line_dedup.remove_repeated_chunks(docs)
    some_left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return _recounted(cleaned.where(some_left).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    kept = near_dedup.link_documents(docs).where("kept").select(F.col("key").alias("_key"))
    keyed = docs.withColumn("_key", document_key(docs["doc_id"], docs["text"]))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; a document can come twice or in part."""
    return _recounted(mixing.mixed_texts(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, and whether they decode to it."""
    coded = pieces.round_trip(docs, jobs.tokenizer_file("piece_bpe_32k.model").read_bytes())
    return docs.select("doc_id", "source", coded.alias("coded")).select(
        "doc_id", "source", "coded.ids", F.col("coded.same").alias("decodes_to_text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
