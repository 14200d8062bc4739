"""Physical layout rewrites: range clustering, Z-order locality and date-partition compaction.

They change which rows share a file, never the rows themselves.  Each writes
to a new location; readers then get data skipping from Parquet row-group
statistics and partition pruning from the folder layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows


def write_clustered(df: DataFrame, cols: Sequence[str], path: str, *, files: int | None = None, max_rows_per_file: int = 0) -> None:
    """Write ``df`` so each file holds one contiguous range of ``cols`` (ranges meet only at end points)."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
    writer = laid.write.mode("errorifexists")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.parquet(path)


def _cuts(df: DataFrame, col: str, bits: int, accuracy: int) -> list[float]:
    k = 2**bits
    probs = [i / k for i in range(1, k)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q")).first()
    qs = [q for q in (row["q"] or []) if q is not None]
    return sorted(set(qs))


def with_z_value(df: DataFrame, cols: Sequence[str], *, bits: int = 10, out_col: str = "_z") -> DataFrame:
    """Add a Z-order (Morton) value interleaving the quantile buckets of ``cols``."""
    out = df
    names = []
    for i, c in enumerate(cols):
        cuts = _cuts(df, c, bits, 10_000)
        splits = [-math.inf, *cuts, math.inf]
        name = f"_zb{i}"
        src = f"_zsrc{i}"
        out = out.withColumn(src, F.coalesce(F.col(c).cast("double"), F.lit(-math.inf)))
        out = Bucketizer(splits=splits, inputCol=src, outputCol=name, handleInvalid="keep").transform(out).drop(src)
        names.append(name)
    z = F.lit(0).cast("long")
    d = len(names)
    for bit in range(bits):
        for j, name in enumerate(names):
            b = F.shiftright(F.col(name).cast("long"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * d + (d - 1 - j)))
    return out.withColumn(out_col, z).drop(*names)


def write_zordered(df: DataFrame, cols: Sequence[str], path: str, *, files: int | None = None, bits: int = 10) -> None:
    """Write ``df`` in Z-order of ``cols`` so a filter on any one of them touches few files."""
    zed = with_z_value(df, cols, bits=bits)
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = zed.repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z")
    laid.write.mode("errorifexists").parquet(path)


def write_compacted(df: DataFrame, partition_col: str, path: str, *, rows_per_file: int = 1_000_000, tiebreak: Sequence[str] = ()) -> None:
    """Write one folder per value of ``partition_col`` with ceil(rows / rows_per_file) files, none larger.

    Rows are numbered in (partition value, tiebreak) order without a global
    window; each row's file slot is its position inside its value divided by
    ``rows_per_file``.  Shuffling on (value, slot) spreads a hot value over many
    tasks while every file stays within the cap.
    """
    order = [F.col(partition_col)] + [F.col(c) for c in tiebreak]
    numbered = number_rows(df, order, id_col="_pos")
    starts = numbered.groupBy(partition_col).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    slots = starts.agg(F.sum(F.ceil(F.col("_n") / F.lit(rows_per_file)))).first()[0] or 1
    # NULL is a partition value like any other.
    starts = starts.select(F.col(partition_col).alias("_value"), "_start")
    with_slot = numbered.join(starts, F.col(partition_col).eqNullSafe(F.col("_value"))).drop("_value").withColumn(
        "_slot", F.floor((F.col("_pos") - F.col("_start")) / F.lit(rows_per_file))
    )
    laid = with_slot.repartition(int(slots), partition_col, "_slot").drop("_pos", "_start", "_slot")
    laid.write.mode("errorifexists").option("maxRecordsPerFile", str(rows_per_file)).partitionBy(partition_col).parquet(path)
