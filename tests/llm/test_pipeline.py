"""The stages of the corpus pipeline on small rows made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", None, len(t or ""), "a", "b") for k, t in rows], SCHEMA).repartition(2)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture()
def tables(spark, scratch):
    """A folder with a benchmark of one item and labels of no document."""
    item = "Which of the three rivers that cross the old town is the longest one in spring?"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch


def test_one_document_of_each_group_stays(spark, tables):
    rng = random.Random(1)
    text, other = prose(rng, 80), prose(rng, 80)
    docs = table(spark, [(2, text + " end"), (1, text), (7, text), (3, other), (3, other), (4, None), (5, ""), (6, " "), (None, prose(rng, 9))])
    kept = cp.one_of_each(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6]


def test_passages_are_cut_where_they_come_again(spark, tables):
    rng = random.Random(2)
    passage = prose(rng, 40)
    docs = table(spark, [(1, passage), (2, "New words: " + passage), (3, passage), (4, None), (5, "odd \ufffd mark")])
    kept = cp.new_passages(spark, docs, tables)
    assert kept.columns == docs.columns
    found = {r.doc_id: (r.text or "", r.n_chars) for r in kept.collect()}
    assert found[1] == (passage, len(passage)) and found[2] == ("New words: ", 11)
    assert found[4][0] == "" and found[5][0] == "odd \ufffd mark" and 3 not in found


def test_documents_with_a_benchmark_item_go(spark, tables):
    leak = "They asked: which of the three rivers that cross the old town is the longest one in spring? Nobody knew."
    docs = table(spark, [(1, leak), (2, "A clean text about rivers."), (2, "A clean text about rivers."), (3, None), (4, ""), (None, "no id")])
    kept = cp.without_benchmark(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2, 3, 4]


@pytest.mark.parametrize("stage", [f for _, f in cp.STAGES])
def test_no_documents(spark, tables, stage):
    assert stage(spark, table(spark, [(1, "x")]).filter("doc_id = 2"), tables).count() == 0


def test_all_stages(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = cp.run(spark, folder).collect()
    ids = [r.doc_id for r in rows]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
    assert all(r.pieces is not None for r in rows)
