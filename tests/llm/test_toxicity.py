"""The classifier finds insults in texts that it has not seen. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopfloor.llm import toxicity

PLAIN = "house river green the of and to in is that walk seven cloud paper table".split()
INSULTS = ["idiot", "moron", "clown"]


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(draw.choice(PLAIN, draw.integers(5, 200)))
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(draw.integers(0, len(words)), str(draw.choice(INSULTS)) + ",")
        rows.append((seed * 100_000 + i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(300, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "idiot"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (7, 0), (8, None)], "doc_id long, toxic int")
    return toxicity.train_toxicity(docs, labels)


def scores(spark, model, rows: list[tuple]) -> dict:
    docs = spark.createDataFrame([(*r, "x", 0.1) for r in rows], "doc_id long, text string, language string, score double")
    return {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}


def test_unseen_texts(spark, model):
    rows = made_up(200, 2)
    got = scores(spark, model, [r[:2] for r in rows])
    assert np.mean([(got[i].score >= 0.5) == toxic for i, _, toxic in rows]) > 0.97
    assert {r.language for r in got.values()} == {"en"}


def test_one_insult_counts_in_a_very_long_text(spark, model):
    long = " ".join(PLAIN * 20_000)
    got = scores(spark, model, [(1, long), (2, long + " you Idiot"), (3, None), (4, ""), (5, "12 34")])
    assert got[1].score < 0.5 <= got[2].score
    assert got[3].score == got[4].score == got[5].score < 0.5 and got[3].language is None


def test_scores_do_not_depend_on_neighbours(model):
    texts = [r[1].encode() for r in made_up(50, 3)]
    alone = [model.score([t])[0][0] for t in texts]
    np.testing.assert_allclose(model.score(texts)[0], alone, rtol=1e-4)


def test_without_examples_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "0 as toxic")
    for known in (labels, labels.limit(0)):
        model = toxicity.train_toxicity(docs, known)
        assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
