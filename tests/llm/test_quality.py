import itertools

import numpy as np
import pytest

from tessera.llm.quality import chains, document_quality, fit_quality, line_features, score_quality
from tessera.llm.words import text_slices
from tests.conftest import data_root


def test_held_out_documents(spark):
    root = data_root("sf0.1")
    rows = document_quality(spark, root).collect()
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    good, bad = ([p for p, t in held if t == y] for y in (1, 0))
    assert sum(good) / len(good) >= 0.98 and sum(bad) / len(bad) <= 0.1
    assert all(0 <= r.score <= 1 for r in rows)


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    good, firsts, bonds = rng.normal(size=9), np.array([0, 4, 5, 9]), rng.normal(size=(2, 2))
    found, pairs, total = chains(good, firsts, bonds)
    expected = np.zeros((2, 2))
    for t, (a, b) in enumerate(itertools.pairwise(firsts)):
        ways = list(itertools.product((0, 1), repeat=b - a))
        weight = np.exp([sum(good[a + i] for i, y in enumerate(w) if y) + sum(bonds[p] for p in itertools.pairwise(w)) for w in ways])
        assert total[t] == pytest.approx(np.log(weight.sum()))
        for i in range(b - a):
            assert found[a + i] == pytest.approx(sum(v for v, w in zip(weight, ways, strict=True) if w[i]) / weight.sum())
        for v, w in zip(weight, ways, strict=True):
            for p in itertools.pairwise(w):
                expected[p] += v / weight.sum()
    assert pairs == pytest.approx(expected)


def test_lines_of_a_batch():
    import pyarrow as pa

    texts = ["One line", None, "a\nb\n", "", "\n", "é é"]
    ((_, _, data, offsets),) = text_slices(pa.array(texts))
    table, lengths, firsts = line_features(data, offsets)
    assert lengths.tolist() == [9, 1, 3, 3, 1, 1, 2, 1, 6]
    assert firsts.tolist() == [0, 1, 2, 5, 6, 8, 9]
    assert np.isfinite(table).all()


def test_odd_rows(spark):
    rows = [(i, "Plain words stand here.\nAnd more of them.\n" * 3 if i % 2 else "### $$$ x\n@@ ||\n" * 4, i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    odd = spark.createDataFrame([(1, None, ""), (1, "", ""), (None, "Plain words stand here.\n" * 40_000, ""), (2, "## $$\n" * 9, "")], docs.schema)
    model = fit_quality(docs, labels)
    scores = [r.score for r in score_quality(odd, model).collect()]
    assert scores[0] == scores[1] and scores[2] > 0.9 and scores[3] < 0.1
    assert score_quality(odd.limit(0), model).collect() == []
    assert {r.score for r in score_quality(odd, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
