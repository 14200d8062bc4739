import random

import numpy as np
import pytest

from tessera.llm.fitting import minimise
from tessera.llm.toxicity import document_toxicity, drop_toxic, fit_toxicity, score_toxicity
from tests.conftest import data_root


def rates(rows, truth):
    """Recall of the labelled rows that are held out, and the share of false alarms."""
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    hits = [p for p, t in held if t == 1]
    alarms = [p for p, t in held if t == 0]
    return sum(hits) / len(hits), sum(alarms) / len(alarms)


def test_held_out_documents(spark):
    root = data_root("sf0.1")
    rows = document_toxicity(spark, root).collect()
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    recall, alarms = rates(rows, truth)
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert recall >= 0.9 and alarms <= 0.02
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_odd_rows(spark):
    # Invented insults and filler words, made up for this test.
    rng = random.Random(1)
    filler = ["plain", "river", "stone", "Garden", "été", "light"]
    rows = [(i, " ".join(rng.choices(filler, k=30) + ["grumblefink!"] * (i % 2)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(999, None), (None, 1)], "doc_id long, toxic int")
    odd = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "GRUMBLEFINK", None), (3, "GRUMBLEFINK", None), (None, "river " * 60_000 + "grumblefink", "c")],
        docs.schema,
    )
    model = fit_toxicity(docs, labels)
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert max(scores[:2]) < 0.3 <= min(scores[2:])
    assert [tuple(r) for r in drop_toxic(docs.where("doc_id < 4").union(odd.limit(2)), model).collect()] == [
        (0, rows[0][1], "x"), (2, rows[2][1], "x"), (1, None, "a"), (2, "", "b")
    ]
    assert score_toxicity(odd.limit(0), model).collect() == []
    assert [r.score for r in score_toxicity(odd, fit_toxicity(docs, labels.limit(0))).collect()] == pytest.approx([0] * 5, abs=1e-5)


def test_only_telling_n_grams_are_gathered(spark, monkeypatch):
    # Made-up words: every text has many of its own, and toxic ones share one more.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    rows = [(i, " ".join([word() for _ in range(60)] + ["grumblefink"] * (i % 2)), i % 2) for i in range(100)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    gathered, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda self: gathered.append(to_arrow(self)) or gathered[-1])
    model = fit_toxicity(docs, labels)
    assert sum(table.nbytes for table in gathered) < 0.1 * sum(4 * len(text) for _, text, _ in rows)
    assert [r.score >= 0.3 for r in score_toxicity(docs, model).orderBy("doc_id").collect()] == [y == 1 for *_, y in rows]


def test_minimise_finds_the_lowest_point():
    scale = np.array([1.0, 30.0, 0.1])
    found = minimise(lambda x: (float(scale @ (x - 2) ** 2), 2 * scale * (x - 2)), np.zeros(3))
    assert found == pytest.approx([2, 2, 2], abs=1e-2)
