"""Finds benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words; an item with fewer
words is one window. A window is a set of word shingles, and a document that
contains the window contains all of them, so joining on one shingle, the
window's rarest in the documents, misses nothing. The shingle's place in the
window and both lengths then rule out starts that cannot fit, and the words
themselves are compared last. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import LOWER, UPPER, written

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3  # words of a shingle; shorter windows are one shingle
MAX_BROADCAST_WINDOWS = 200_000  # about 40 MB; more windows are searched in blocks of this size


def words_of(text: Column) -> Column:
    """Letters and digits in runs, A-Z lower-cased; every non-ASCII character counts as a letter."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, NO_WORD), "")


def _shingle(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(width)])


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """``item_id``, ``window`` (array of words): the distinct windows of each item."""
    items = benchmark.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("w"))
    items = items.filter((F.size("w") > 0) & F.col("item_id").isNotNull())
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (window - 1)))
    return items.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("w", i, F.lit(window)))).alias("window")).distinct()


def _exploded(docs: DataFrame) -> DataFrame:
    """A row for each word place. ``posexplode_outer`` keeps Spark from parsing the text twice,
    as it would to filter out texts without words."""
    return docs.select("doc_id", "w", F.posexplode_outer("w").alias("pos", "word"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row a document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window) and ``items`` (ids of the items with occurring windows, in text order).

    Null and blank texts have no words and no hits. ``doc_id`` must name a
    document: identical repeated rows come back once. An empty benchmark finds
    nothing. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("w"))
    pairs = written(benchmark_windows(benchmark, window, item_col, item_text_col), "benchmark-windows")
    windows = written(pairs.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id()),
                      "benchmark-windows")
    windows = windows.withColumn("width", F.least(F.size("window"), F.lit(SHINGLE)))
    widths = sorted(r.width for r in windows.select("width").distinct().collect()) or [SHINGLE]  # SHINGLE rows at most

    found = None
    for width in widths:
        part = windows.filter(F.col("width") == width)
        anchors = written(_rarest_shingles(docs, part, width), "benchmark-anchors")
        blocks = max(1, -(-anchors.count() // MAX_BROADCAST_WINDOWS))
        for block in range(blocks):
            own = anchors.filter(F.pmod(F.xxhash64("window_id"), F.lit(blocks)) == block)
            hits = _occurrences(docs, own, width)
            found = hits if found is None else found.union(hits)
    found = written(found, "benchmark-hits")

    spans = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.when(
            F.col("window_id").isNotNull(), F.struct("start", "stop"))).alias("spans"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
    spans = spans.withColumn("n_hit", F.aggregate(F.array_sort("spans"), start, lambda acc, s: F.struct(
        (acc.n + F.greatest(F.lit(0), s.stop - F.greatest(s.start, acc.stop))).alias("n"),
        F.greatest(acc.stop, s.stop).alias("stop")), lambda acc: acc.n))
    items = (found.filter(F.col("window_id").isNotNull()).select("doc_id", "window_id").distinct()
             .join(windows.select("window_id", "window"), "window_id").join(pairs, "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return spans.join(items, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _rarest_shingles(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """``token``, ``place``, ``window_id``, ``window``: each window under its rarest shingle."""
    tokens = windows.select("window_id", "window", F.explode(
        F.sequence(F.lit(0), F.size("window") - width)).alias("place"))
    tokens = tokens.withColumn("token", _shingle(F.col("window"), F.col("place"), width))
    wanted = tokens.select("token").distinct()
    if wanted.count() <= 2 * MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    seen = _exploded(docs).select(_shingle(F.col("w"), F.col("pos"), width).alias("token"))
    counts = seen.join(wanted, "token").groupBy("token").count()
    first = F.min_by(F.struct("token", "place"), F.struct(F.coalesce("count", F.lit(0)), "place"))
    best = tokens.join(counts, "token", "left").groupBy("window_id").agg(first.alias("best"))
    return best.join(windows, "window_id").select("best.token", "best.place", "window_id", "window")


def _occurrences(docs: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """Every occurrence of the windows, and a row without a window for each document.

    Exploding, joining and comparing run in one generated loop over a
    document's words, so the text is not copied for each of them.
    """
    start = F.col("pos") - F.col("place")
    length = F.size("window")
    fits = ((F.col("token") == _shingle(F.col("w"), F.col("pos"), width))
            & (start >= 0) & (start + length <= F.size("w"))
            & (F.slice("w", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")))
    joined = _exploded(docs).join(F.broadcast(anchors), fits, "left")
    return joined.filter(F.col("window_id").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0)).select(
        "doc_id", F.size("w").alias("n_words"), "window_id", start.alias("start"), (start + length).alias("stop"))
