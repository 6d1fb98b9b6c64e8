"""How far the sources of each language use other words than one another.

A CountVectorizer turns every document into an exact sparse vector of term
counts. Terms carry their language, so that one fit learns a vocabulary for
each language, and the least document frequency counts that language's
documents alone. The vectors are summed for every (language, source) group.
Two groups are then compared by their sums: a term's share of a group is
smoothed, scaled to 10^9 and rounded down to an integer, so all later
arithmetic is exact and no result depends on the partitioning.

The vocabulary passes through Spark's driver, as CountVectorizer keeps it
there; everything that grows with documents or groups stays distributed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import written
from tripmart.session import scratch_path

# For bytes.translate: lower-cases A-Z and turns all other ASCII characters but letters into spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
ENTRIES = 1_000_000  # vector entries that a summing task gathers before it adds them up
CELLS = 1_000_000  # terms times sources that one task compares at once


def lang_terms(texts: pd.Series, langs: pd.Series, min_docs: int) -> pd.DataFrame:
    """The runs of letters in each text (A-Z lower-cased), one a line, each behind its language and a space.

    ``lines`` holds them all. ``seen`` holds each once, and only in the first ``min_docs`` texts that have it:
    that is enough to tell which terms stand in so many documents.
    """
    lines, seen = [], []
    in_docs, often = defaultdict(Counter), defaultdict(set)
    for text, lang in zip(texts, langs):
        start, words = quote(lang).encode() + b" ", text.encode().translate(LETTERS).split()
        new = set(words) - often[lang]
        in_docs[lang].update(new)
        often[lang].update(w for w in new if in_docs[lang][w] >= min_docs)
        for found, own in ((lines, words), (seen, new)):
            found.append((start + (b"\n" + start).join(own)).decode() if own else "")
    return pd.DataFrame({"lines": lines, "seen": seen}, dtype=object)


def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each (lang, source), summed over the sparse vectors of a task.

    Sums are given out whenever ENTRIES entries have been gathered, so a group can occur several times.
    """
    numbers, keys, counts = {}, [], []

    def sums() -> pa.RecordBatch:
        key, place = np.unique(np.concatenate([np.empty(0, np.int64), *keys]), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.empty(0), *counts])).astype(np.int64)
        langs, sources = (pa.array([g[k] for g in numbers], pa.string()) for k in (0, 1))
        keys.clear(), counts.clear()
        return pa.record_batch({"lang": langs.take(pa.array(key >> 32)), "source": sources.take(pa.array(key >> 32)),
                                "term": pa.array((key & 0xFFFFFFFF).astype(np.int32)), "n": pa.array(total)})

    for batch in batches:
        group = [numbers.setdefault(g, len(numbers)) for g in zip(*(batch[c].to_pylist() for c in ("lang", "source")))]
        lengths = pc.list_value_length(batch["indices"]).to_numpy(zero_copy_only=False)
        terms = batch["indices"].flatten().to_numpy(zero_copy_only=False)
        keys.append((np.repeat(np.array(group, np.int64), lengths) << 32) + terms)
        counts.append(batch["values"].flatten().to_numpy(zero_copy_only=False))
        if sum(map(len, keys)) > ENTRIES:
            yield sums()
    yield sums()


def share(count: str, total: str) -> Column:
    """1 + floor(10^9 * (count + 1) / total), exact for totals up to 9 * 10^15.

    The nine digits are divided out three at a time, so that nothing overflows.
    """
    rest, digits = f"({count} + 1L)", []
    for _ in range(3):
        digits.append(f"({rest} * 1000L div {total})")
        rest = f"({rest} * 1000L % {total})"
    return F.expr(f"1L + 1000000L * {digits[0]} + 1000L * {digits[1]} + {digits[2]}")


def excess(p, q):
    """(p - q)^2 / q, rounded down: what a term with share p adds where q is usual."""
    return (p - q) * (p - q) // q


def compare_sources(terms: pd.DataFrame, groups: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Summed excess of every source over every other, for one language's slice of terms.

    ``terms`` holds the terms that occur (``source``, ``term``, ``p``),
    ``groups`` every source with the share ``p0`` of a term that it lacks.
    Only terms that one of two sources has are looked at one by one.
    """
    names, p0 = groups["source"].to_numpy(), groups["p0"].to_numpy()
    row = pd.Index(names).get_indexer(terms["source"])
    order = np.argsort(row, kind="stable")
    row, p = row[order], terms["p"].to_numpy()[order]
    found, column = np.unique(terms["term"].to_numpy()[order], return_inverse=True)
    shares = np.repeat(p0[:, None], len(found), axis=1)
    shares[row, column] = p
    ends = np.searchsorted(row, np.arange(len(names) + 1))
    lacking = len(found) - np.diff(ends)
    for at, name in enumerate(names):
        # As if the source had none of the terms, then corrected for those that it has.
        sums = np.concatenate([[0], np.cumsum(excess(p0[at], p))])
        value = np.diff(sums[ends]) + lacking * excess(p0[at], p0)
        own = slice(ends[at], ends[at + 1])
        others = shares[:, column[own]]
        value += (excess(p[own], others) - excess(p0[at], others)).sum(axis=1)
        yield pd.DataFrame({"source": name, "item": names, "value": value})[names != name]


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every group of ``docs``.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as empty
    text, and other columns are ignored. A language keeps the terms that stand
    in at least ``min_docs`` of its rows, repeated rows included. Part ``pair``
    lists all other sources of the language by how much the group differs from
    them. Part ``term`` lists up to ``top_terms`` terms that the group uses
    more than its language does. Ties go to the smaller item. A group without
    kept terms has pairs but no terms; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))

    def both(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return lang_terms(texts, langs, min_docs)

    def words(lines: str) -> Column:
        return F.when(F.col(lines) == "", F.array().cast("array<string>")).otherwise(F.split(lines, "\n")).alias("words")

    terms = F.pandas_udf(both, "lines string, seen string")(F.col("text"), F.col("lang"))
    # Written once, as the fit and the vectors both read them and no stage then needs two kinds of Python workers.
    table = written(rows.select("lang", "source", terms.alias("t")).select("lang", "source", "t.*"), "terms")
    rows = table.select("lang", "source", words("lines"))
    # A fit fails without a single term, so it also sees a word that no document can hold.
    filler = spark.range(min_docs).select(F.array(F.lit("")).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=float(min_docs),
                            vocabSize=2**31 - 1).fit(table.select(words("seen")).union(filler))
    saved = scratch_path(spark, "vocabulary")
    model.save(saved)
    vocabulary = spark.read.parquet(f"{saved}/data").select(F.posexplode("vocabulary").alias("term", "word"))

    vectors = model.transform(rows).select("lang", "source", F.unwrap_udt("vector").alias("v"))
    sums = vectors.select("lang", "source", "v.indices", "v.values").mapInArrow(
        sum_vectors, "lang string, source string, term int, n long")
    # Dealt by term alone, so that one shuffle serves a group's and a language's counts.
    term = Window.partitionBy("term")
    counts = written(sums.repartition("term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).select(
        "*", F.sum("n").over(term).alias("lang_n"), (F.col("source") == F.min("source").over(term)).alias("is_first")),
        "group-terms")
    langs = counts.groupBy("lang").agg(F.count_if("is_first").alias("kept"), F.sum("n").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        langs, "lang", "left").select(
        "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
        F.greatest(F.coalesce("total", F.lit(0)) + F.coalesce("kept", F.lit(0)), F.lit(1)).alias("total"),
        (F.col("lang_total") + F.col("kept")).alias("lang_total"))
    slices = F.ceil(F.count("*").over(Window.partitionBy("lang")) * F.col("kept") / CELLS).cast("int")
    groups = written(groups.withColumn("slices", F.greatest(slices, F.lit(1))), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "total"))

    def compare(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        found = pd.concat(compare_sources(terms, groups))
        return found.assign(lang=key[0])[["lang", "source", "item", "value"]]

    everyone = groups.select("lang", "source", F.expr("1L + 1000000000L div total").alias("p0"),
                             F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    sliced = shares.select("lang", "source", "term", "p", F.pmod("term", "slices").alias("slice"))
    pairs = sliced.groupBy("lang", "slice").cogroup(everyone.groupBy("lang", "slice")).applyInPandas(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))

    group = Window.partitionBy("lang", "source")
    terms = shares.withColumn("q", share("lang_n", "lang_total")).filter("p > q").select(
        "lang", "source", "term", F.expr("(p - q) * (p - q) div q").alias("value"))
    # The words are looked up for the highest values alone, all ties included.
    best = terms.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).filter(
        F.col("place") <= top_terms).join(vocabulary, "term").withColumn("item", F.substring_index("word", " ", -1))

    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))
              for name, part in (("pair", pairs), ("term", best))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= top_terms))
