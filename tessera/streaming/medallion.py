"""Incremental medallion load: append bronze, upsert silver, recompute gold, once per landed file.

One checkpointed stream reads new purchase files.  Each micro-batch
  1. writes its raw rows to ``bronze/batch=<id>`` (a rerun of the batch rewrites the same folder),
  2. upserts the latest version of each transaction into bucketed silver
     (later file wins, independent of the order files arrive in),
  3. recomputes gold from all of silver.
Every step is idempotent, so a replayed or resumed batch leaves the tables unchanged.  Silver switches to a batch's rows in one
step, so a stop at any point loses none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import marts
from tessera.operators.keyed import latest_per_key
from tessera.operators.purchases import PURCHASE_COLUMNS, silver_order, silver_valid
from tessera.streaming import bucketed, ingest

CSV_TYPES = {
    "transaction_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "store_id": "bigint",
    "quantity": "int", "transaction_date": "date", "total_price": "double", "channel": "string",
}


@dataclass
class MedallionPaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver_latest"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def read_silver(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    """Silver: the valid latest versions, typed as the silver table."""
    latest = bucketed.read_current(spark, paths.silver)
    return latest.where(silver_valid()).withColumn("total_price", F.col("total_price").cast("decimal(18,2)")).select(*PURCHASE_COLUMNS)


def upsert_silver(spark: SparkSession, batch: DataFrame, paths: MedallionPaths, buckets: int) -> bool:
    """Merge a batch's rows into the latest versions of the buckets they touch; False when the batch is empty."""
    bucketed.keep_bucket_count(spark, paths.silver, buckets)
    rows = batch.select(*PURCHASE_COLUMNS).withColumn(bucketed.BUCKET, bucketed.bucket_of("transaction_id", buckets))
    touched = bucketed.touched_buckets(rows)
    if not touched:
        return False
    old = bucketed.read_buckets(spark, paths.silver, touched)
    both = rows if old is None else rows.unionByName(old.select(*rows.columns))
    latest = latest_per_key(both, ["transaction_id"], silver_order())
    bucketed.replace_buckets(spark, latest, paths.silver, touched)
    return True


def recompute_gold(spark: SparkSession, paths: MedallionPaths, products: DataFrame) -> None:
    sales = read_silver(spark, paths).join(products.select("product_id", "category"), "product_id", "left")
    marts.monthly_store_category_sales(sales).write.mode("overwrite").parquet(paths.gold)


def load_increment(spark: SparkSession, landing: str, paths: MedallionPaths, products: DataFrame, *, buckets: int = 16) -> None:
    """Process every purchase file landed since the last run, then stop."""

    def each(batch: DataFrame, batch_id: int) -> None:
        folder = f"{paths.bronze}/batch={batch_id}"
        batch.withColumn("source_file", F.col("_file")).select(*PURCHASE_COLUMNS).write.mode("overwrite").parquet(folder)
        if upsert_silver(spark, spark.read.parquet(folder), paths, buckets):
            recompute_gold(spark, paths, products)

    ingest.csv_batches(spark, landing, paths.checkpoint, CSV_TYPES, each)


def read_gold(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    return spark.read.parquet(paths.gold)


def read_bronze(spark: SparkSession, paths: MedallionPaths) -> DataFrame:
    return spark.read.parquet(paths.bronze).select(*PURCHASE_COLUMNS)

