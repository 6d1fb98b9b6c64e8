"""The source audit against plain counting in Python. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tripmart.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, n string, p0 long"


def expected(rows, min_docs: int, top: int) -> set[tuple]:
    words = [("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""), lang or "", source or "")
             for text, lang, source in rows]
    words = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t), lang, source) for t, lang, source in words]
    in_docs, counts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for terms, lang, source in words:
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = {o: sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept) for o in sources if o != s}
            terms = {t: (own[s][t] - usual[t]) ** 2 // usual[t] for t in kept
                     if counts[lang, s][t] and own[s][t] > usual[t]}
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["tree", "River", "STONE", "über", "ÉTÉ", "日本", "a1b", "it's", "x_y", " z"]
    found = [(" ".join(rng.choices(vocabulary, k=rng.randrange(60))), rng.choice(["en", "de", None]),
              rng.choice(["s1", "s2", "s3", None, "Ä"])) for _ in range(80)]
    found += [(None, "en", "no text"), ("", "fr", "s1"), ("once", "fr", "s2"), ("1 2 3", "it", "s1"),
              ("tree " * 5000, "en", "s1"), *[("copy of a text", "es", "s1")] * 3]
    return found


@pytest.mark.parametrize("cells", [divergence.CELLS, 7])
def test_source_divergence(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "ENTRIES", cells)
    docs = spark.createDataFrame([(i, *r, 1, "x", 2) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    found = divergence.source_divergence(docs, min_docs=3, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 3, 4)


def test_common_terms_are_fitted_on_few_documents():
    texts, langs = pd.Series(["Tree tree a", "tree b", "", "tree a", "tree"]), pd.Series(["en", "en", "en", "en", "de"])
    found = divergence.lang_terms(texts, langs, 2)
    assert found["lines"].tolist() == ["en tree\nen tree\nen a", "en tree\nen b", "", "en tree\nen a", "de tree"]
    assert [sorted(t.split("\n")) for t in found["seen"]] == [["en a", "en tree"], ["en b", "en tree"], [""], ["en a"],
                                                             ["de tree"]]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_share_of_huge_counts(spark):
    n, total = 4_000_000_000_000_123, 8_999_999_999_999_999
    row = spark.createDataFrame([(n, total)], "n long, total long").select(divergence.share("n", "total"))
    assert row.first()[0] == 1 + 10**9 * (n + 1) // total
