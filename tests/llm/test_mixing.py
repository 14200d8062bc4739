from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources, repeat_to_targets, source_mixture, three_one_two
from tests.conftest import data_root


def targets_by_hand(sizes, share=1.5, epochs=2.0):
    """Share by weight, hold what is too much, share the excess among the rest until none is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, held = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(epochs * sizes[s] for s in held)
        free = [s for s in order if s not in held]
        target = {s: epochs * sizes[s] for s in held} | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if target[s] > epochs * sizes[s]}
        if not above:
            return target
        held |= above


def check(rows, slack):
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for source, size, _, _, words in rows:
        sizes[source] += size
        taken[source] += words
        longest[source] = max(longest[source], size)
        assert words <= 2 * size
    expected = targets_by_hand(sizes)
    for source, size, source_size, target, _ in rows:
        assert source_size == sizes[source]
        assert target == pytest.approx(expected[source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= longest[source] * slack + 1e-6


def test_documents_reach_their_targets(spark):
    root = data_root("sf0.01")
    source = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = source_mixture(spark, root).collect()
    assert len(rows) == len(source) and all(source[r.doc_id][1] == r["size"] for r in rows)
    check([(source[r.doc_id][0], r["size"], r.source_size, r.target, r.taken) for r in rows], 0.5)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mixture(spark, root).collect()))


def test_nulls_empty_texts_hot_source_and_clashing_names(spark):
    rows = [(i, "a b c " * (i % 9), ["hot", "hot", "b", None, "~", "=x", ""][i % 7], 5) for i in range(900)]
    rows += [(None, None, None, 1), (1, "a b c", "hot", 5), (7, " \x85", "none　", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, luck int")
    found = mix_sources(docs.withColumn("cell", F.lit(1)), three_one_two()).collect()
    assert len(found) == len(rows) and {"luck", "cell"} <= found[0].asDict().keys()
    check([(r.source, r["size"], r.source_size, r.target, r.copies * r["size"]) for r in found], 0.5)
    repeated = repeat_to_targets(docs, three_one_two())
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r.copies for r in found)


def test_empty_tables_and_tables_without_words(spark):
    kind = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], kind), three_one_two()).collect() == []
    assert [r.copies for r in mix_sources(spark.createDataFrame([(1, None, "a")], kind), three_one_two()).collect()] == [0]
