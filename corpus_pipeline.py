"""Turns the ``documents`` table into token ids that a language model can train on.

The stages drop poor and toxic documents, keep one document of each group of
near copies, drop those that hold benchmark passages, and encode the rest. Each
works on all rows that the one before it kept.

A null text counts as empty. Texts without words are copies of one another, so
one of them stays. Rows that repeat an id are one document and stay or go
together. All columns are kept until the texts are encoded. An empty table
passes every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, decontamination, quality, simhash, toxicity
from tripmart.llm.common import read_table, written
from tripmart.llm.jobs import ACCEPT, BYTE_RANKS, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not call toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < ACCEPT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, width=4, distance=4)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, and ``text`` as decoded from them."""
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS)))
    ids = byte_bpe.encode_documents(docs, bpe)
    return ids.select("doc_id", "ids", F.decode(bpe.decode(F.col("ids")), "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
