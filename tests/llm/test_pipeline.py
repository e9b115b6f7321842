"""Each stage of the corpus pipeline, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    # A text with a copy in capitals, a repeated row, a near copy and rows without doc_id.
    one, two = text(120), text(40)
    near = one.rsplit(" ", 1)[0] + " end"
    rows = [(1, one), (2, one.upper()), (3, near), (4, two), (4, two), (None, two), (None, "alone"), (None, "alone"), (5, None), (6, "")]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)


def test_one_row_of_each_text_stays(spark, docs, sf0001):
    kept = pipeline.drop_exact_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect() if r.doc_id not in (2, 3, 4)) == [(0, "alone"), (6, "")]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [2, 3, 4, 6]


def test_one_document_of_near_copies_stays(spark, docs, sf0001):
    kept = pipeline.drop_near_copies(spark, docs.where("doc_id is null or doc_id in (1, 3, 4)"), sf0001)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 0, 1, 4, 4]


@pytest.mark.parametrize("step", [pipeline.drop_toxic, pipeline.drop_low_quality])
def test_filters_keep_rows_whole(spark, sf0001, step):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = step(spark, table, sf0001)
    assert kept.columns == table.columns
    assert 0 < kept.count() < table.count() and kept.exceptAll(table).isEmpty()


def test_all_stages_end_in_full_sequences(spark, sf0001):
    rows = pipeline.run(spark, sf0001).toPandas()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048
    pieces = rows.sort_values("start").groupby("doc_id")
    assert (pieces["length"].sum() == pieces["doc_tokens"].first()).all()
