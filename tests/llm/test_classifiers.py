"""Classifiers on held-out documents and on texts made for the test."""

import random

import pyarrow as pa
import pytest

from tessera.llm import jobs
from tessera.llm.quality import quality_scores
from tessera.llm.toxicity import ToxicityModel, toxicity_scores


@pytest.mark.parametrize("job,label,least", [(jobs.document_toxicity, "toxic", 0.97), (jobs.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    scored = job(spark, folder).where("held_out")
    known = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, total = known.selectExpr(f"avg(cast(predicted = {label} as int))", "count(*)").first()
    assert total > 500 and right >= least


def test_swapping_group_terms_keeps_neutral_mentions_neutral():
    # Invented sentences in which insults mostly name one group.
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(200)]
    text = lambda *extra: " ".join([*rng.sample(filler, 8), *extra]) + "."
    toxic = [text("muslims", rng.choice(["awful", "vile"])) for _ in range(200)]
    clean = [text(*(["muslims"] if i % 20 == 0 else [])) for i in range(200)]
    texts, labels = pa.array(toxic + clean), [1] * 200 + [0] * 200
    neutral = pa.array(["muslims met word1 word2.", "word1 muslims word9."])
    plain = ToxicityModel().fit(texts, labels, swap_penalty=0.0)
    fair = ToxicityModel().fit(texts, labels, swap_penalty=5.0)
    assert (fair.score(neutral) < 0.5).all() and (fair.score(neutral) < plain.score(neutral)).all()
    assert (fair.score(pa.array(["word1 muslims vile.", "people awful."])) > 0.5).all()


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_scores_of_odd_rows(spark, scores):
    docs = spark.createDataFrame([(1, "a b", 5), (2, None, None), (None, "", 1), (4, "x " * 50_000, 2)], "doc_id long, text string, toxicity int")
    for labels in ([], [(1, 1)], [(1, 1), (4, 0), (None, 1), (2, 0)]):
        found = scores(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()
        assert len(found) == 4 and all(0 <= r[-1] <= 1 for r in found)
    assert scores(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, label int")).count() == 0


def test_last_text_may_score_below_zero():
    model = ToxicityModel()
    model.weights -= 1
    texts = ["one two", "three four five"]
    together = model.score(pa.array(texts))
    assert list(together) == [model.score(pa.array([t]))[0] for t in texts]
    assert together[1] < together[0] < 0.5
