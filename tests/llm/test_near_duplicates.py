import itertools
import random

import numpy as np
import pytest

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import document_groups, estimate_similarity, keep_one_of_each, near_duplicates, registers
from tests.conftest import data_root


def word_set(text, width):
    words = bytes(text or "", "utf-8").lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def groups_by_hand(rows, width, percent):
    """Compare all pairs, then follow links to the smallest id."""
    sets = {i: word_set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_match_all_pairs_on_invented_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "\x85x", "A", "a"]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "x " * 30_000)]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string").repartition(5)
    for width, percent in ((3, 85), (5, 80)):
        found = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=width, percent=percent).collect()}
        assert found == groups_by_hand(rows, width, percent)


def test_documents_match_all_pairs(spark):
    root = data_root("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in document_groups(spark, root).collect()}
    assert found == groups_by_hand(rows, 3, 85)


def test_empty_table_and_rows_without_id(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None), (7, "A b c")], kind)
    assert sorted((r.doc_id is None, r.doc_id) for r in keep_one_of_each(docs).collect()) == [(False, 4), (True, None)]


def test_one_row_of_each_group_stays(spark):
    a, b, c = ("".join(f"{k}{i} " for i in range(30)) for k in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (None, c, "x"), (None, c, "x"), (None, b, "x"), (3, "", "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(3)
    assert sorted(map(str, keep_one_of_each(docs).collect())) == sorted(
        map(str, spark.createDataFrame([rows[0], rows[3], rows[4], *rows[7:]], docs.schema).collect())
    )


def test_estimates_follow_the_similarity():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.85):
        pairs = []
        for _ in range(60):
            pool = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
            own = int(2000 * (1 - share) / 2)
            pairs.append((registers(pool[own:]), registers(pool[: 2000 - own])))
        a, b = (np.array(x) for x in zip(*pairs, strict=True))
        n = np.full(60, 2000.0 - own)
        assert estimate_similarity(a, b, n, n).mean() == pytest.approx(share, abs=0.04)


def test_sketches_merge_by_the_larger_register():
    pool = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    assert (np.maximum(registers(pool[:300]), registers(pool[200:])) == registers(pool)).all()


def test_long_chains_and_stars_become_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (2000, None), (301, 302)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(200)} | {301: 301, 302: 301}
