import numpy as np

from tessera.llm.near_vectors import clusters_needed, embedding_groups, near_vectors, tied_groups
from tests.conftest import data_root


def groups_by_hand(rows, least=0.9):
    """Compare all pairs of sound vectors, then follow the links."""
    sound = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[i][1] for i in sound], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    label = np.array([rows[i][0] for i in sound])
    while True:
        low = np.array([label[n].min() for n in near])
        if (low == label).all():
            break
        label = low
    out = {i: (0, i, True) for i, _ in rows}
    return out | {rows[i][0]: (int(n.sum()) - 1, int(c), bool(c == rows[i][0])) for i, n, c in zip(sound, near, label, strict=True)}


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = [(0, None), (1, []), (2, [0.0] * 16), (3, [1.0] * 15 + [None]), (4, [float("nan")] + [1.0] * 15), (5, [float("inf")] + [0.0] * 15)]
    for _ in range(120):
        centre, spread = rng.normal(size=16), rng.choice([0.05, 0.3, 0.45])
        rows += [(len(rows) + k, (centre + spread * rng.normal(size=16)).tolist()) for k in range(rng.integers(1, 9))]
    hot = rng.normal(size=16)
    rows += [(len(rows) + k, (hot + 0.01 * rng.normal(size=16)).tolist()) for k in range(300)]
    rows += [(len(rows) + k, (hot * (1 + k % 2)).tolist()) for k in range(80)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, component_id string").repartition(4)
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    expected = groups_by_hand(rows)
    assert found.keys() == expected.keys()
    assert np.mean([found[i] == expected[i] for i in found]) >= 0.98
    assert sum(v[0] for v in found.values()) >= 0.98 * sum(v[0] for v in expected.values())


def test_documents_embeddings(spark):
    root = data_root("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(spark, root).collect()} == groups_by_hand(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_missing_and_shared_ids(spark):
    same, other = [1.0, 2.0, 0.0], [0.0, 0.0, 1.0]
    table = spark.createDataFrame([(None, same), (1, same), (1, same), (2, same), (3, other), (None, None)], "vec_id long, embedding array<double>")
    found = sorted((tuple(r) for r in near_vectors(table).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True), (None, 0, None, True)]


def test_every_link_inside_a_cluster_counts():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(60, 24)), 10, 0) + rng.choice([0.15, 0.35], (600, 1)) * rng.normal(size=(600, 24))
    x = x[rng.permutation(600)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = groups_by_hand(list(enumerate(x.tolist())))
    assert tied_groups(x, 0.9).tolist() == [expected[i][1] for i in range(600)]


def test_isolated_pairs_decide_beside_a_large_group(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    hot = unit(rng.normal(size=(1, 32)) + 0.02 * rng.normal(size=(1500, 32)))
    one = unit(rng.normal(size=(1500, 32)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    rows = np.concatenate([hot, one, 0.905 * one + (1 - 0.905**2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    pairs = near_vectors(table).where("id >= 1500")
    assert pairs.where("n_links > 0").count() >= 0.98 * 3000


def test_more_clusters_are_needed_among_more_pivots():
    x = np.random.default_rng(2).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert clusters_needed(x[:200], x[200:230], 0.9, 0.98) <= 3 < clusters_needed(x[:200], x[200:2200], 0.9, 0.98)
    assert clusters_needed(x[:1], x[:1], 0.9, 0.98) == 1
