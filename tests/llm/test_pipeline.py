"""Every stage of the corpus pipeline, and all in a row, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, note string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A tables folder: a quarter of the documents holds an insult, ten share a passage, and some rows are odd."""
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("riv", "ston", "wind", "gard", "lett") for b in ("er", "ing", "ow", "en", "ly", "ed")]
    passage = " ".join(rng.choices(words, k=50))
    rows, toxic = [], []
    for i in range(400):
        text = rng.choices(words, k=30)
        if i % 4 == 0:
            text[rng.randrange(30)] = "idiot"
        text = " ".join(text) + (f" only{i} {passage}" if i % 40 == 1 else "")
        rows.append((i, text, "en", "a", len(text), None))
        toxic.append((i, 1, int(i % 4 == 0)))
    rows += [(400, rows[1][1], "en", "b", 1, "copy"), (401, None, None, None, None, None), (402, "", "en", "b", 0, "")]
    rows += [(403, "", "en", "b", 0, ""), (404, " ".join(rng.choices(words, k=9000)), "en", "b", 1, "long")]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, DOCS)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder, passage


def test_toxic_documents_go(spark, corpus):
    docs, folder, _ = corpus
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(405) if i % 4 or i >= 400}


def test_one_near_duplicate_stays(spark, corpus):
    docs, folder, _ = corpus
    kept = STAGES["near_duplicates"](spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert 400 not in ids and 402 not in ids and 403 not in ids  # a copy, and texts without words after the null one
    assert set(range(400)) | {401, 404} == ids


def test_shared_passages_are_cut(spark, corpus):
    docs, folder, passage = corpus
    before = {r.doc_id: r for r in docs.where("doc_id <> 400").collect()}
    cut = STAGES["repeated_passages"](spark, docs.where("doc_id <> 400"), folder)
    assert cut.columns == docs.columns
    rows = cut.collect()
    assert len(rows) == len(before)
    for r in rows:
        if r.doc_id < 400 and r.doc_id % 40 == 1:
            assert r.text == before[r.doc_id].text.removesuffix(f" {passage}") and r.n_chars == len(r.text)
        else:
            assert (r.text, r.note) == (before[r.doc_id].text, before[r.doc_id].note)


def test_stages_accept_an_empty_table(spark, corpus):
    docs, folder, _ = corpus
    for stage in STAGES.values():
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, corpus):
    _, folder, _ = corpus
    pieces = corpus_pipeline.run(spark, folder)
    found = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert all(r.n == r.tokens for r in found)
    assert {r.doc_id for r in found} == {i for i in range(400) if i % 4} | {401, 404}
