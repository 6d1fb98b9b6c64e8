"""SimHash fingerprints and near-duplicate groups found by pigeonring filtering.

Two fingerprints link if they differ in at most ``distance`` bits. Cut the 64
bits into a ring of ``distance + 2`` segments. If the differences add up to no
more than ``distance``, then some segment starts a chain along the ring whose
every prefix of l segments has at most l * distance / segments differences.
The first segment of that chain is equal, and so is another one. Fingerprints
are therefore dealt out by pairs of segments, compared only with those that
share such a pair, and dropped as soon as a prefix breaks its budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import written
from tripmart.llm.components import connected_components

BITS = 64
BLOCK = 4096  # fingerprints of one segment pair that are compared in one piece


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - width + 1].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        rows = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, width) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps})

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, "doc_id long, fp long")


def segments(distance: int) -> list[tuple[int, int]]:
    """Offset and width of each segment of the ring."""
    cuts = np.linspace(0, BITS, distance + 3).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def linked_pairs(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``distinct`` holds each fingerprint once, as ``fp``. Of a dense group only
    enough links come out to connect it. A segment pair that very many
    fingerprints share is cut into blocks, and every two blocks are compared
    by a task of their own.
    """
    ring = segments(distance)
    part = [F.shiftrightunsigned("fp", a).bitwiseAND((1 << n) - 1) for a, n in ring]
    pairs = list(combinations(range(len(ring)), 2))
    keys = F.array(*[F.lit(k << 40) + part[i] * (1 << 20) + part[j] for k, (i, j) in enumerate(pairs)])
    keyed = distinct.select("fp", F.explode(keys).alias("key"))
    crowded = keyed.groupBy("key").count().filter(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = keyed.join(crowded, "key", "left").select(
        "fp", "key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.greatest(own, other) * 65536 + F.least(own, other)))).alias("block"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch])
            last = (batch["key"] == batch["key"].iloc[-1]) & (batch["block"] == batch["block"].iloc[-1])
            held = batch[last]
            yield _compare(batch[~last], ring, pairs, distance)
        if held is not None:
            yield _compare(held, ring, pairs, distance)

    return (dealt.repartition("key", "block").sortWithinPartitions("key", "block")
            .mapInPandas(run, "a long, b long").distinct())


def _budgets(ring, start: int, distance: int) -> list[tuple[np.uint64, int]]:
    """The bits and the allowed differences of each prefix of the chain from ``start``."""
    out, mask = [], 0
    for length in range(1, len(ring) + 1):
        offset, width = ring[(start + length - 1) % len(ring)]
        mask |= ((1 << width) - 1) << offset
        out.append((np.uint64(mask), length * distance // len(ring)))
    return out


def _compare(rows: pd.DataFrame, ring, pairs, distance: int) -> pd.DataFrame:
    """Links within each run of equal ``key`` and ``block``; the rows are sorted by them."""
    fp, key, block = (rows[c].to_numpy() for c in ("fp", "key", "block"))
    fp = fp.view(np.uint64)
    bounds = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1]), True]) \
        if len(fp) else np.zeros(1, int)
    size = np.diff(bounds)
    chains = []
    for i, j in pairs:  # the chain may start at the segment that the other one follows within half the ring
        gap, half = j - i, len(ring) / 2
        chains.append([_budgets(ring, s, distance) for s, ok in ((i, gap <= half), (j, gap >= half)) if ok])

    def close(x: np.ndarray, pair: int) -> np.ndarray:
        hit = np.zeros(len(x), bool)
        for chain in chains[pair]:
            left = np.arange(len(x))
            for mask, most in chain:
                left = left[np.bitwise_count(x[left] & mask) <= most]
            hit[left] = True
        return hit

    found = []
    small = np.flatnonzero((size > 1) & (size <= 8))
    for n in np.unique(size[small]):
        first = bounds[:-1][small[size[small] == n]]
        for i, j in combinations(range(n), 2):
            a, b = fp[first + i], fp[first + j]
            kinds = key[first] >> 40
            for pair in np.unique(kinds):
                own = kinds == pair
                hit = close(a[own] ^ b[own], pair)
                found.append(np.stack([a[own][hit], b[own][hit]]))
    for at in np.flatnonzero(size > 8):
        rest, pair = fp[bounds[at]:bounds[at + 1]], int(key[bounds[at]] >> 40)
        front = []
        while len(rest):
            if not front:
                front, rest = [rest[0]], rest[1:]
            one = front.pop()
            hit = close(rest ^ one, pair)
            found.append(np.stack([np.full(hit.sum(), one, np.uint64), rest[hit]]))
            front.extend(rest[hit])
            rest = rest[~hit]
    a, b = np.concatenate(found, axis=1).view(np.int64) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest id of the group) of every document.

    A null or blank text has fingerprint zero and links like any other. Exact
    copies share a fingerprint, so they count once in the search however many
    there are. Other columns are not read.
    """
    rows = written(fingerprints(docs, width, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_pairs(distinct.select("fp"), distance)).withColumnRenamed("node", "fp")
    groups = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(least, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")
