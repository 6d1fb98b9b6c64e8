"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import scratch_path
from tripmart.sources.sinks import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
# For bytes.translate: lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The table cuts the lineage: a lost executor rereads files instead of
    recomputing the steps before them.
    """
    spark = df.sparkSession
    return materialize(spark, df, scratch_path(spark, name))


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``: the split into train and held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fold_of_value(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def shuffle_width(spark: SparkSession) -> int:
    """How many groups to deal whole texts into: the session's shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def balanced_sample(labelled: DataFrame, label: str, rows_each: int) -> DataFrame:
    """At most ``rows_each`` rows of every label, the first by a hash of ``doc_id``.

    The bound is what a model is fitted on, whatever the size of the corpus.
    Only the ids and labels of about one and a half times as many rows are sorted.
    """
    rows = labelled.select("doc_id", label).filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    draw, most = F.shiftrightunsigned(F.xxhash64("doc_id"), 34), 1 << 30
    wanted = F.lit(False)
    for r in rows.groupBy(label).count().collect():  # one row a label
        least = int(min(1.0, (1.5 * rows_each + 100) / r[1]) * most)  # leaves few rows to rank
        wanted = wanted | ((F.col(label) == F.lit(r[0])) & (draw < least))
    rank = F.row_number().over(Window.partitionBy(label).orderBy(draw, "doc_id"))
    return rows.filter(wanted).withColumn("_rank", rank).filter(F.col("_rank") <= rows_each).drop("_rank")


def texts_of(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sample's rows with their whole texts (null: empty)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id")


def mapped(data: np.ndarray) -> np.ndarray:
    """The array as a read-only memory map of an unnamed temporary file.

    Pages that are not in use can leave memory, and the file goes with the
    process that made it.
    """
    if not data.size:
        return data
    with tempfile.TemporaryFile() as file:
        file.write(data.tobytes())
        file.flush()
        return np.memmap(file, data.dtype, "r", shape=data.shape)


def by_id_range(docs: DataFrame, with_next: bool = False) -> DataFrame:
    """``docs`` dealt out by ranges of ``doc_id`` (numbered in ``part``) and sorted within them.

    The ranges are cut at quantiles of the ids, which are read alone, so no
    text is read to find them. ``with_next`` ends each range with a copy
    (``is_copy``) of the document that follows it; the first one follows the last.
    """
    width = shuffle_width(docs.sparkSession)
    cuts = [k / (2 * width) for k in range(2 * width)]
    firsts = sorted(set(docs.agg(F.percentile_approx("doc_id", cuts, 10_000)).first()[0] or [])
                    | {x for x in docs.agg(F.min("doc_id")).first() if x is not None})
    bounds = F.array(*map(F.lit, firsts)) if firsts else F.array().cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))) - 1
    if not with_next:
        dealt = docs.withColumn("part", own).repartition(width, "part")
        return dealt.sortWithinPartitions("part", "doc_id")
    before = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(
        F.struct(own.alias("part"), F.lit(False).alias("is_copy")),
        F.struct(F.pmod(own - 1, F.lit(max(1, len(firsts)))).alias("part"), F.lit(True).alias("is_copy"))))
    rows = F.coalesce(before, F.array(F.struct(own.alias("part"), F.lit(False).alias("is_copy"))))
    return (docs.select("*", F.inline(rows)).repartition(width, "part")
            .sortWithinPartitions("part", "is_copy", "doc_id"))


def text_groups(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Runs of texts with about ``chars`` characters, so that their words fit in memory together."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > chars:
            yield slice(start, at)
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
