"""Layout jobs: rewrite silver purchases for data skipping and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import layout
from tessera.operators.purchases import PURCHASE_COLUMNS
from tessera.plans.retail import stored_silver
from tessera.session import work_dir
from tessera.sources.tables import Tables


def _silver(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver: a layout first reads it for its cut points or counts, then rewrites it."""
    return stored_silver(spark, Tables(spark, root))


def cluster_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or work_dir(spark, "silver-clustered")
    layout.write_clustered(_silver(spark, root), ["store_id", "transaction_date"], path)
    return spark.read.parquet(path).select(*PURCHASE_COLUMNS)


def zorder_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or work_dir(spark, "silver-zordered")
    layout.write_zordered(_silver(spark, root), ["customer_id", "product_id"], path)
    return spark.read.parquet(path).select(*PURCHASE_COLUMNS)


def compact_partitions(spark: SparkSession, root: str, out: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    path = out or work_dir(spark, "silver-by-date")
    layout.write_compacted(_silver(spark, root), "transaction_date", path, rows_per_file=rows_per_file, tiebreak=["transaction_id"])
    return spark.read.parquet(path).select(*PURCHASE_COLUMNS)
