"""Turn raw documents into training shards: drop toxic texts, near-duplicates and benchmark leaks, mix sources, shard.

Every stage takes ``(spark, docs, root)`` and returns the documents that go on, with their columns; the last one adds each
document's ``shard`` and ``slot``.  ``root`` holds the side tables: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.frames import cut
from tessera.llm.mixing import repeat_to_targets, three_one_two
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.sharding import shard_documents
from tessera.llm.toxicity import drop_toxic, fit_toxicity
from tessera.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, root, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return repeat_to_targets(docs, three_one_two())


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next one starts."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
