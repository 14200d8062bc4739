from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_every_stage_decides_and_keeps_the_columns(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[3] and counts[2] <= counts[1]
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert placed.count() == docs.count()
    assert {r.shard for r in placed.select("shard").distinct().collect()} == set(range(16))


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    root = data_root("sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_keep_clashing_columns_and_odd_rows(spark):
    root = data_root("sf0.001")
    own = {"size": "big", "target": "x", "copies": "y", "score": "z", "source_size": "s", "key": "k"}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0)], docs.schema)
    docs = docs.union(odd)
    for name, value in own.items():
        docs = docs.withColumn(name, F.lit(value))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        assert [tuple(r) for r in docs.select(*own).distinct().collect()] == [tuple(own.values())]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == docs.count()
