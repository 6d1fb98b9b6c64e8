"""Every stage of the corpus pipeline on given documents and odd rows made up for this test."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tripmart.llm.common import read_table

ODD = {9_000_001: None, 9_000_002: "", 9_000_003: " \n ", 9_000_004: "word " * 60_000, 9_000_005: "日本語"}


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory) -> str:
    """The given tables with odd rows, a repeated row, an exact copy and a copied benchmark passage."""
    place = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), place)
    given = read_table(spark, sf_small, "documents")
    first = given.orderBy("doc_id").first().asDict()
    passage = max((r.text for r in read_table(spark, sf_small, "benchmark").collect() if r.text), key=len)
    made = [first, first | {"doc_id": 9_000_006}, first | {"doc_id": 9_000_007, "text": f"See here: {passage} End."}]
    made += [dict.fromkeys(given.columns) | {"doc_id": i, "text": t} for i, t in ODD.items()]
    rows = given.union(spark.createDataFrame([tuple(r[c] for c in given.columns) for r in made], given.schema))
    rows.selectExpr("*", "1 AS score", "'x' AS component_id").coalesce(2).write.parquet(f"{place}/documents.parquet")
    return str(place)


def ids(df) -> Counter:
    return Counter(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_filtering_stage(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    kept, given = stage(spark, docs, folder), ids(docs)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert found and all(given[i] == n for i, n in found.items())  # repeated rows share their fate
    if stage is corpus_pipeline.drop_near_copies:
        assert 9_000_006 not in found and min(given) in found
        assert len(found.keys() & {9_000_001, 9_000_002, 9_000_003}) == 1  # texts without words are copies
    if stage is corpus_pipeline.drop_contaminated:
        assert 9_000_007 not in found and found.keys() >= ODD.keys()


def test_encoding_stage(spark, folder):
    docs = read_table(spark, folder, "documents").filter("doc_id > 9000000 or doc_id < 20")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = corpus_pipeline.encode(spark, docs, folder).collect()
    assert {r.doc_id: r.text for r in found} == texts
    assert all(bool(r.ids) == bool(texts[r.doc_id]) for r in found)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_without_documents(spark, folder, name, stage):
    assert stage(spark, read_table(spark, folder, "documents").limit(0), folder).count() == 0
