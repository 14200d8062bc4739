import zlib
from collections import defaultdict

from tessera.llm import sharding
from tessera.llm.sharding import document_shards, shard_documents
from tests.conftest import data_root


def shares(rows, shards):
    """Bytes and slots of every shard."""
    sizes, slots = [0] * shards, defaultdict(list)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_sizes_are_near_equal_though_a_third_are_copies(spark):
    rows = [(i, "the same text " * 20, 1, "x") for i in range(2000)] + [(i, f"text {i} " * (i % 60), 2, None) for i in range(2000, 6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, `key` string")
    for parts in (7, 50):
        found = shard_documents(docs, 7, parts=parts).collect()
        assert sorted(r.doc_id for r in found) == list(range(6000))
        sizes = shares(found, 7)
        assert max(sizes) - min(sizes) <= 0.005 * sum(sizes) / 7 + 600
    assert found[0].asDict().keys() == {"doc_id", "text", "key", "shard", "slot"}


def test_few_counts_at_once_find_equal_shares_too(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS", 64)
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 60)) for i in range(4000)], "doc_id long, text string")
    sizes = shares(shard_documents(docs, 4, parts=48).collect(), 4)
    assert max(sizes) - min(sizes) <= 0.005 * sum(sizes) / 4 + 600


def test_a_very_long_text_takes_one_place(spark):
    docs = spark.createDataFrame([(i, "short") for i in range(50)] + [(50, "long text " * 1_000_000)], "doc_id long, text string")
    assert sum(shares(shard_documents(docs, 4).collect(), 4)) == 50 * 6 + 10_000_001


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, None), (3, "é"), (None, "é")]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, rows))
    shares(found, 3)
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 3).collect() == []


def test_small_groups_of_equal_texts_share_a_shard(spark):
    rows = [(i, f"words of text number {i // 2}") for i in range(8000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    where = defaultdict(set)
    for r in found:
        where[r.text].add(r.shard)
    assert all(len(s) == 1 for s in where.values())


def test_document_digests(spark):
    root = data_root("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = document_shards(spark, root).collect()
    assert len(found) == len(texts)
    sizes = [0] * 16
    for r in found:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(body) + 1, zlib.crc32(body), "bytes", None)
        sizes[r.shard] += r["size"]
    assert max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) for t in texts.values())
