"""Keep the type 1 and type 2 customer dimensions current as change files arrive.

The clean change log is the source of truth.  Each micro-batch
  1. writes its raw lines, parsed with field rescue, to ``bronze/batch=<id>``,
  2. appends its clean events to the log under ``log/batch=<id>/bucket=<b>``,
  3. recomputes the keys it holds, and no others, from their events in the log,
     and swaps the key buckets of both dimensions that they lie in.
No state lives in the streaming engine and no event is too late: a late
event changes the log, and the recompute puts it at its place in time.
Every step rewrites the same folders when a batch is replayed, so replays
and restarts give the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cdc
from tessera.session import checkpoint_root
from tessera.streaming import bucketed
from tessera.streaming.ingest import relative_file_path, rescue_json

FEED_FIELDS = ["id", *cdc.FEED_PAYLOAD, "operation", "operation_date"]


@dataclass
class CdcPaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def log(self) -> str:
        return f"{self.root}/change_log"

    @property
    def scd1(self) -> str:
        return f"{self.root}/customers_scd1"

    @property
    def scd2(self) -> str:
        return f"{self.root}/customers_scd2"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def apply_batch(spark: SparkSession, bronze_rows: DataFrame, batch_id: int, paths: CdcPaths, buckets: int) -> None:
    """Append one batch of bronze rows to the log and refresh the dimensions for the buckets it touched."""
    folder = f"{paths.bronze}/batch={batch_id}"
    bronze_rows.write.mode("overwrite").parquet(folder)
    clean = cdc.clean_feed(spark.read.parquet(folder).select(*cdc.FEED_COLUMNS))
    bucketed.keep_bucket_count(spark, paths.log, buckets)
    clean = clean.withColumn(bucketed.BUCKET, bucketed.bucket_of("id", buckets))
    clean.write.mode("overwrite").partitionBy(bucketed.BUCKET).parquet(f"{paths.log}/batch={batch_id}")
    # Asked of the clean rows: a batch without any leaves a folder that can't be read as a table.
    touched = bucketed.touched_buckets(clean)
    if not touched:
        return
    checkpoint_root(spark)
    keys = clean.select("id").distinct().checkpoint()
    log = spark.read.parquet(paths.log).where(F.col(bucketed.BUCKET).isin(touched)).drop("batch", bucketed.BUCKET)
    events = log.join(keys, "id", "left_semi").checkpoint()
    for dimension, path in ((cdc.scd1, paths.scd1), (cdc.scd2, paths.scd2)):
        content = dimension(events).withColumn(bucketed.BUCKET, bucketed.bucket_of("id", buckets))
        before = bucketed.read_buckets(spark, path, touched)
        if before is not None:
            content = content.unionByName(before.join(keys, "id", "left_anti"))
        bucketed.replace_buckets(spark, content, path, touched)


def apply_feed_files(spark: SparkSession, landing: str, paths: CdcPaths, *, buckets: int = 16,
                     files_per_batch: int | None = None, fields: Sequence[str] = FEED_FIELDS) -> None:
    """Process every change file landed since the last run (one or more micro-batches), then stop."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    lines = reader.load(landing)
    parsed = lines.select(*rescue_json(F.col("value"), fields), relative_file_path(spark, landing).alias("source_file"))
    query = (
        parsed.writeStream.foreachBatch(lambda df, i: apply_batch(spark, df, i, paths, buckets))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_scd1(spark: SparkSession, paths: CdcPaths) -> DataFrame:
    return bucketed.read_current(spark, paths.scd1)


def read_scd2(spark: SparkSession, paths: CdcPaths) -> DataFrame:
    return bucketed.read_current(spark, paths.scd2)
