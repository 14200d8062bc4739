"""Append flows between stored tables, and refreshes of stored views.

An append flow streams the new files of one Parquet table through a
stateless transform into another, matching columns by name; the checkpoint
makes it exactly-once, and ``availableNow`` drains what is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import cdc
from tessera.operators.quality import Rule, expect_or_drop, passes
from tessera.streaming.ingest import drain


def append_flow(
    spark: SparkSession,
    source: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    *,
    columns: Sequence[str] | None = None,
) -> None:
    """Stream new rows of the ``source`` table through ``transform`` and append them to ``target``."""
    rows = spark.readStream.schema(schema).parquet(source)
    out = transform(rows)
    if columns:
        out = out.select(*columns)
    drain(out, target, checkpoint)


def counted_flow(
    spark: SparkSession, source: str, rules: Sequence[Rule], target: str, checkpoint: str,
    *, each: Callable[[DataFrame], DataFrame] = lambda rows: rows, by: str = "source_file", files_per_batch: int | None = None,
) -> None:
    """Stream new rows of the ``source`` table into ``<target>/rows`` if they pass all ``rules``, and count what is dropped.

    Passing rows go through ``each`` first.  ``<target>/counts`` has, for every value of ``by`` and every rule, the ``rows``
    read, the ``violations`` of the rule (a NULL result is one) and the rows ``kept``.  Rows and counts of a micro-batch have a
    folder of their own, which a replay writes again, so that they count once however often the flow stops.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def load(batch: DataFrame, number: int) -> None:
        each(expect_or_drop(batch, rules)).write.mode("overwrite").parquet(f"{target}/rows/batch={number}")
        good = F.lit(True)
        for _, rule in rules:
            good &= passes(rule)
        totals = [F.count(F.lit(1)).alias("rows"), F.count_if(good).alias("kept")]
        totals += [F.count_if(~passes(rule)).alias(f"_{i}") for i, (_, rule) in enumerate(rules)]
        failed = ", ".join(f"'{name}', _{i}" for i, (name, _) in enumerate(rules))
        counts = batch.groupBy(by).agg(*totals).select(by, F.expr(f"stack({len(rules)}, {failed}) as (rule, violations)"), "rows", "kept")
        counts.select(by, "rule", "rows", "violations", "kept").coalesce(1).write.mode("overwrite").parquet(f"{target}/counts/batch={number}")

    query = reader.parquet(source).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_feed_flow(spark: SparkSession, bronze: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append flow from the bronze customer feed to the clean change table ``<target>/rows``; returns all counts so far."""
    counted_flow(spark, bronze, cdc.clean_rules(), target, checkpoint, each=cdc.typed_feed, files_per_batch=files_per_batch)
    return spark.read.parquet(f"{target}/counts").drop("batch")


def refresh_view(query: DataFrame, target: str) -> DataFrame:
    """Recompute a stored view from its current inputs and replace it; the view is never its own input."""
    query.write.mode("overwrite").parquet(target)
    return query.sparkSession.read.parquet(target)

