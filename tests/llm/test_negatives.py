"""Hard negatives agree with a plain search over all scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label string, block int, `turn of` int"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    rows = list({r[0]: r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])}.values())
    out = set()
    for dim in {len(r[1]) for r in rows}:
        ids, labels = (np.array([r[i] for r in rows if len(r[1]) == dim]) for i in (0, 2))
        vectors = np.floor(256 * np.array([r[1] for r in rows if len(r[1]) == dim])).astype(int)
        for i in np.flatnonzero(ids % every == 0):
            scores = vectors @ vectors[i]
            order = np.lexsort((ids, -scores))
            for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
                hard = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
                out |= {(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(hard[:10], 1)}
    return out


def found(spark, rows: list[tuple], every: int) -> set[tuple]:
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_agrees_with_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(negatives, "PACK_ROWS", 7)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(4, 40))
    rows = [(i, (centres[i % 4] * 0.4 + draw.normal(size=40)).round(1).tolist(), "abc"[i % 3]) for i in range(600)]
    # Equal vectors tie; others lack a label, a number or a finite one, are empty, or are shorter than the rest.
    rows += [(1000 + i, rows[0][1], "b") for i in range(30)]
    rows += [(2000, None, "a"), (2010, [], "a"), (2020, [None] + [1.0] * 39, "a"), (2030, [float("nan")] * 40, "a"),
             (2040, [1.0] * 40, None), (2050, [1.0, 2.0], "a"), (2051, [1.0, 1.9], "a"), (2052, [0.5, 1.0], "b"), (2060, [0.0] * 40, "c")]
    want = expected(rows, 10)
    assert len(want) > 1000 and found(spark, rows, 10) == want


def test_empty_table(spark):
    assert found(spark, [], 10) == set()


def test_scores_beyond_doubles_stay_exact():
    columns = np.array([[2**30, 2**30 + 1, 1], [2**30, 2**30, 1]])
    rows, scores = negatives.best_in_windows(np.array([2**31, 2**31 + 1]), columns, columns.min(axis=1), columns.max(axis=1),
                                             np.arange(3), np.arange(3), [(float("-inf"), float("inf"))], 2)[0]
    assert rows.tolist() == [1, 0] and scores[0] - scores[1] == 2**31
