"""A stored summary per group, kept current as the versions of a change log arrive one at a time.

One bucketed table has rows of three levels: the current row of every entry, how many entries of each group have each amount, and
the summary of each group.  A version takes the old rows of its entries out of their groups and puts the new ones in, so a
maximum stays right when its entry leaves.  Only the buckets with changed entries and groups are read and written.

All of a version shows at once, together with its number.  A version that arrives again changes nothing, and one that stopped
half-way leaves the summary as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming import bucketed
from tessera.streaming.bucketed import BUCKET, bucket_of

ENTRY, AMOUNT, GROUP = "entry", "amount", "group"


def _count(n: int) -> Column:
    return F.lit(n).cast("bigint").alias("n")


def _moved(before: DataFrame | None, changes: DataFrame, groups: Sequence[str], amount: str, key: str) -> DataFrame:
    """By how much a version changes the number of entries per group and amount.

    Every touched group has a row without amount, too: it keeps the version even if no other row of the group stays.
    """
    moves = changes.where(~F.col("is_delete")).select(*groups, amount, _count(1))
    if before is not None:
        moves = moves.unionByName(before.join(changes.select(key), key, "left_semi").select(*groups, amount, _count(-1)))
    mark = F.struct(F.lit(None).cast(changes.schema[amount].dataType).alias(amount), _count(0))
    moves = moves.select(*groups, F.inline(F.array(F.struct(amount, "n"), mark)))
    return moves.groupBy(*groups, amount).agg(F.sum("n").alias("n"))


def apply_version(
    changes: DataFrame, version: int, path: str, *, key: str, groups: Sequence[str], amount: str, buckets: int = 16
) -> bool:
    """Take one version into the summary at ``path``; False if it is in there already.

    ``changes`` has, for each key that the version changes, the full new row or ``is_delete``.  Versions arrive in ascending
    order.  NULL is a group value like any other.
    """
    spark = changes.sparkSession
    if (found := bucketed.manifest(spark, path)) and version <= found["applied"]:
        return False
    bucketed.keep_bucket_count(spark, path, buckets)
    changes = changes.select(key, *groups, amount, "is_delete").dropDuplicates([key]).withColumn(BUCKET, bucket_of(key, buckets))
    touched = bucketed.touched_buckets(changes)
    before = bucketed.read_buckets(spark, path, touched)

    # Groups lie behind the entries, in as many buckets again.
    moved = _moved(before, changes, groups, amount, key).withColumn(BUCKET, bucket_of(groups, buckets) + buckets)
    moved = moved.withColumn("last_version", F.lit(version).cast("bigint")).persist()
    regrouped = bucketed.touched_buckets(moved)
    entries, amounts = changes.where(~F.col("is_delete")).drop("is_delete"), moved
    if before is not None:
        entries = entries.unionByName(before.join(changes.select(key), key, "left_anti").select(*entries.columns))
        stored = bucketed.read_buckets(spark, path, regrouped).where(F.col("level") == AMOUNT)
        amounts = amounts.unionByName(stored.select(*amounts.columns))
    amounts = amounts.groupBy(*groups, amount, BUCKET).agg(F.sum("n").alias("n"), F.max("last_version").alias("last_version"))
    amounts = amounts.where((F.col("n") != 0) | F.col(amount).isNull())
    summary = amounts.groupBy(*groups, BUCKET).agg(
        F.sum("n").alias("n"),
        F.sum(F.col(amount) * F.col("n")).cast("decimal(20,2)").alias("total"),
        F.max(amount).alias(amount),
        F.max("last_version").alias("last_version"),
    )
    content = summary.where("n > 0").withColumn("level", F.lit(GROUP))
    for rows, level in ((amounts, AMOUNT), (entries, ENTRY)):
        content = content.unionByName(rows.withColumn("level", F.lit(level)), allowMissingColumns=True)
    bucketed.replace_buckets(spark, content, path, touched + regrouped, applied=version)
    moved.unpersist()
    return True


def read_summary(spark: SparkSession, path: str, groups: Sequence[str], amount: str) -> DataFrame:
    """One row per group that has entries: ``entries``, ``total_<amount>``, ``largest_<amount>`` and ``last_version``."""
    rows = bucketed.read_current(spark, path).where(F.col("level") == GROUP)
    return rows.select(
        *groups, F.col("n").alias("entries"), F.col("total").alias(f"total_{amount}"), F.col(amount).alias(f"largest_{amount}"), "last_version"
    )
