"""Change a stored Parquet table: append rows in its declared types, or upsert any table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tessera.streaming import bucketed


class BadSourceKey(ValueError):
    """Source rows with a NULL in their key, or with a key that occurs twice."""


def declared(column: str, kind: DataType) -> Column:
    """``column`` as the declared type; a value that doesn't fit fails the job instead of becoming NULL."""
    value = F.col(column).try_cast(kind)
    message = F.concat(F.lit(f"{column}: not a valid {kind.simpleString()}: "), F.col(column).cast("string"))
    return F.when(value.isNull() & F.col(column).isNotNull(), F.raise_error(message).cast(kind)).otherwise(value).alias(column)


def insert_values(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the table at ``path``, by position and in the types that it declares; returns the table.

    Decimals are rounded half up.  If any value doesn't fit, the job fails before it commits and the table stays as it was.
    """
    schema = rows.sparkSession.read.parquet(path).schema
    placed = rows.toDF(*schema.names)
    placed.select(*[declared(f.name, f.dataType) for f in schema]).write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def save_keyed(rows: DataFrame, path: str, keys: Sequence[str], buckets: int = 16) -> DataFrame:
    """Store ``rows`` as a new table that ``merge_upsert`` can change by ``keys``; returns the table."""
    spark = rows.sparkSession
    bucketed.keep_bucket_count(spark, path, buckets)
    bucketed.replace_buckets(spark, rows.withColumn(bucketed.BUCKET, bucketed.bucket_of(keys, buckets)), path, range(buckets))
    return bucketed.read_current(spark, path)


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of either table; a key in ``source`` takes all its values from there.  Columns match by name."""
    return target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns).unionByName(source.select(*target.columns))


def check_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Refuse source rows with a NULL in their key, or with a key that occurs twice."""
    missing = F.lit(False)
    for k in keys:
        missing |= F.col(k).isNull()
    if bad := source.groupBy(*keys).count().where(missing | (F.col("count") > 1)).limit(5).collect():
        raise BadSourceKey(f"source keys {list(keys)} are NULL or repeated, for example {[tuple(r)[:-1] for r in bad]}")


def merge_upsert(source: DataFrame, path: str, keys: Sequence[str], buckets: int = 16) -> DataFrame:
    """Upsert ``source`` into the table at ``path``, stored by ``save_keyed`` with the same keys, and return the table.

    Only the buckets that hold a source key are read and written anew, and readers switch over to them in one step.  A bad
    source key is refused before anything is written; a stop on the way leaves the table as it was.
    """
    spark = source.sparkSession
    check_keys(source, keys)
    bucketed.keep_bucket_count(spark, path, buckets)
    target = bucketed.read_current(spark, path)
    # In the types of the table, on which the place of a key depends.
    source = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema])
    source = source.withColumn(bucketed.BUCKET, bucketed.bucket_of(keys, buckets))
    if touched := bucketed.touched_buckets(source):
        merged = merge_rows(bucketed.read_buckets(spark, path, touched), source, keys)
        bucketed.replace_buckets(spark, merged, path, touched)
    return bucketed.read_current(spark, path)
