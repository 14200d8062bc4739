"""Global order without a single partition.

Spark's un-partitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into one task.  These helpers instead range-partition the data on the
ordering columns, sort within each partition, freeze that layout with a
reliable checkpoint (so a retried task sees the same partitions), and add
per-partition offsets taken from a table with one row per partition.  All
heavy work stays distributed; only the per-partition counts meet in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_layout(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Range-partition and sort ``df``; return it checkpointed with ``_pid``/``_mid`` plus per-partition counts.

    The counts frame has ``_pid``, ``_n`` and ``_before`` (rows in earlier partitions).
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Persisting first lets the checkpoint write the sorted partitions without sorting them a second time.
    laid = staged.checkpoint(eager=True)
    staged.unpersist()
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return laid, counts


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    *,
    id_col: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = position 1..N of each row under ``order`` (ties in arbitrary but fixed order)."""
    laid, counts = range_layout(df, order, partitions)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = laid.join(F.broadcast(counts.select("_pid", "_before")), "_pid")
    return out.withColumn(id_col, F.col("_before") + local + F.lit(1)).drop("_pid", "_mid", "_before")


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    *,
    tiebreak: Sequence[Column] = (),
    partitions: int | None = None,
) -> tuple[list[float | None], int]:
    """Exact percentiles with linear interpolation between closest ranks (as pandas and DuckDB do).

    Returns the values in the order of ``probs`` and the count of non-NULL values.
    Only the two ranked rows around each percentile reach the driver.
    ``tiebreak`` columns spread a heavily repeated value over several partitions.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"), *tiebreak)
    order = [F.col("_v")] + [F.col(c) if isinstance(c, str) else c for c in vals.columns[1:]]
    laid, counts = range_layout(vals, order, partitions)
    per = {r["_pid"]: (r["_before"], r["_n"]) for r in counts.collect()}
    n = sum(c for _, c in per.values())
    if n == 0:
        return [None for _ in probs], 0
    wanted: dict[int, tuple[int, int, float]] = {}
    positions = set()
    for p in probs:
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        wanted[p] = (lo + 1, hi + 1, h - lo)
        positions.update({lo + 1, hi + 1})
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = laid.join(F.broadcast(counts.select("_pid", "_before")), "_pid").withColumn(
        "_pos", F.col("_before") + local + F.lit(1)
    )
    found = {r["_pos"]: r["_v"] for r in numbered.where(F.col("_pos").isin(sorted(positions))).select("_pos", "_v").collect()}
    out = []
    for p in probs:
        lo, hi, frac = wanted[p]
        out.append(found[lo] + frac * (found[hi] - found[lo]))
    return out, n


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    *,
    out_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over this row and every row before it in ``order``.

    Partition totals are summed on a table of one row per partition; the
    within-partition running sum is a window keyed by the partition.
    """
    laid, _ = range_layout(df, order, partitions)
    sums = laid.groupBy("_pid").agg(F.sum(value).alias("_s"))
    sums = sums.withColumn(
        "_sbefore",
        F.sum("_s").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    )
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = laid.withColumn("_within", F.sum(value).over(w))
    joined = within.join(F.broadcast(sums.select("_pid", "_sbefore")), "_pid")
    total = F.col("_within") + F.coalesce(F.col("_sbefore"), F.lit(0).cast(joined.schema["_within"].dataType))
    return joined.withColumn(out_col, total).drop("_pid", "_mid", "_within", "_sbefore")
