"""I-Match document fingerprints over randomised lexicon subsets.

The lexicon keeps the terms within a band of inverse document frequency:
neither words that stand everywhere nor words too rare to tell documents
apart. Copies of a text count once there. A random hash cuts the terms into SLOTS
disjoint subsets. A document's distinct lexicon terms are sorted, and each
subset's terms are hashed together; small edits leave most of the subset hashes
as they were.

Where less than half of a document's terms are in the lexicon, others join them up
to that half, in the order of their hashes. So an edit that brings in lexicon
terms does not displace all terms that the fingerprint had.

A long document would fill every subset with so many terms that any edit
changed all of them. Its fingerprint therefore uses only each second, fourth,
eighth ... part of the lexicon, until less than one term is left for a subset, and
keeps two neighbouring levels so that texts of similar length share one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import TERM_BYTES, by_id_range, written

SLOTS = 64
DIGITS = 4  # hexadecimal digits of a subset's hash
MIN_SHARE, MAX_SHARE = 1 / 2000, 1 / 10  # of distinct texts that a lexicon term stands in
FLUSH_TERMS = 500_000  # distinct terms that a counting task holds before it emits them
BROADCAST_ROWS = 2_000_000  # repeated texts up to which their ids are sent to every worker


def terms(text: str) -> set[bytes]:
    return set(text.encode().translate(TERM_BYTES).split())


def build_lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE,
                  id_col: str = "doc_id", text_col: str = "text") -> set[bytes]:
    """Terms that stand in between ``min_share`` and ``max_share`` of all distinct texts.

    Each text holds a bounded number of distinct terms d on average, so
    the lexicon has at most d / min_share terms, whatever the corpus's size.
    ``id_col`` must name a document.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"]):
                if weight == 1:
                    seen.update(terms(text))
                else:
                    seen.update(dict.fromkeys(terms(text), weight))
                if len(seen) > FLUSH_TERMS:
                    yield pd.DataFrame({"term": seen.keys(), "n": seen.values()})
                    seen.clear()
        yield pd.DataFrame({"term": list(seen.keys()), "n": list(seen.values())})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = written(texts.groupBy(F.unhex(F.md5("text")).alias("digest")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).drop("digest"), "distinct-texts")
    total, repeated = groups.count(), groups.filter("copies > 1")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    # All copies weigh 1 together: the first one takes back what the others count too much.
    weighed = texts.join(repeated, "doc_id", "left").select(
        "text", F.coalesce(2 - F.col("copies"), F.lit(1)).alias("weight"))
    found = weighed.mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = found.filter((F.col("n") >= min_share * total) & (F.col("n") <= max(1, max_share * total)))
    return {bytes(r.term) for r in band.select("term").toLocalIterator()}


def fingerprint(text: str, lexicon: set[bytes]) -> str:
    """Level and subset hashes of both levels, over at least half of the text's terms."""
    own = terms(text)
    kept = own & lexicon
    missing = (len(own) + 1) // 2 - len(kept)
    if missing > 0:
        kept.update(sorted(own - kept, key=xxhash.xxh3_128_digest)[:missing])
    kept = sorted(kept)
    level = (len(kept) // SLOTS).bit_length()
    subsets = [[b""] * SLOTS, [b""] * SLOTS]
    for term in kept:
        h = xxhash.xxh3_64_intdigest(term)
        for k in (0, 1):
            if not (h >> 32) & ((1 << level + k) - 1):
                subsets[k][h % SLOTS] += term + b" "
    return f"{level:02x}" + "".join(
        xxhash.xxh3_64_hexdigest(s)[:DIGITS] if s else "-" * DIGITS for half in subsets for s in half)


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among the subsets that either text has terms in (0 to 1)."""
    if a == b:
        return 1.0
    x, y = int(a[:2], 16), int(b[:2], 16)
    if abs(x - y) > 1:
        return 0.0
    size, level = SLOTS * DIGITS, max(x, y)
    a, b = (t[2 + size * (level - own):][:size] for t, own in ((a, x), (b, y)))
    pairs = [(a[k:k + DIGITS], b[k:k + DIGITS]) for k in range(0, size, DIGITS)]
    used = [p == q for p, q in pairs if p[0] != "-" or q[0] != "-"]
    return sum(used) / len(used) if used else 0.0


def fingerprints(docs: DataFrame, lexicon: set[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fingerprint"] = [fingerprint(t, shared.value) for t in batch.pop("text")]
            yield batch

    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).mapInPandas(run, "doc_id long, fingerprint string")


def edit_report(docs: DataFrame, lexicon: set[bytes]) -> DataFrame:
    """How the fingerprints stand an edit: the last quarter of each text (``doc_id``, ``text``)
    replaced by the beginning of the next document's, by ascending id (after the last: the first).

    Each text is shuffled once, into ranges of ids that end with a copy of
    the next range's first document. ``near_edited`` and ``near_next`` are the
    likeness to the edited text and to the next document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, part, copy in zip(batch["doc_id"], batch["text"], batch["part"], batch["is_copy"]):
                own = fingerprint(text, shared.value)
                if last and last[2] == part:
                    before = last[1]
                    cut = len(before) // 4
                    edited = before[:len(before) - cut] + text[:cut]
                    mark = fingerprint(edited, shared.value)
                    rows.append((last[0], len(before), hashlib.sha256(edited.encode()).hexdigest(), last[3], mark,
                                 likeness(last[3], mark), likeness(last[3], own)))
                last = None if copy else (doc_id, text, part, own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                              "edited_fingerprint", "near_edited", "near_next"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return by_id_range(texts, with_next=True).mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
