"""Shards of nearly equal bytes by histogram sort.

The rows get a sort key, and the job looks for the keys that part them into equal shares: it counts the exact bytes below
evenly spaced candidate keys, keeps the interval around each wanted share, and counts again on a finer grid until every
boundary is close enough.  Only then do the rows move, once, each straight to its place.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import cut, fresh
from tessera.sources.tables import read_table

#: The upper bits of a key come from the text, so equal texts are neighbours; the others come from the id.
TEXT_BITS = 40
#: A count splits each key interval into 2**12 cells, or into fewer (2**4 at least) when many intervals are open, so that about
#: ``CELLS`` counts reach the driver at once.
STEP_BITS, FEWEST_BITS, CELLS = 12, 4, 1 << 18


def sort_key(text: Column, row_id: Column) -> Column:
    return F.shiftleft(F.shiftright(F.xxhash64(text), 64 - TEXT_BITS), 64 - TEXT_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(row_id), TEXT_BITS)
    )


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that part ``keys`` (``key``, ``size``) into ``parts`` runs of nearly equal size, with the rows below each.

    A boundary is settled when it is within ``tolerance`` of a part's share, or when no key lies between the candidates.
    If a boundary between different texts is within the tolerance, it is preferred to one inside a group of equal texts.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / parts
    found: dict[int, tuple[int, int]] = {}
    # For every key interval that holds open boundaries: the bytes and rows below it, and the boundaries.
    shift, open_ = 64, {0: (0, 0, list(range(1, parts)))}
    while open_:
        step = min(STEP_BITS, shift, max(FEWEST_BITS, (CELLS // len(open_)).bit_length() - 1))
        counted = keys if shift == 64 else keys.where(F.shiftright("key", shift).isin(list(open_)))
        cells = counted.groupBy(F.shiftright("key", shift - step).alias("cell")).agg(F.sum("size"), F.count("*"))
        within: dict[int, list] = {}
        for cell, size, rows in sorted(map(tuple, cells.collect())):
            within.setdefault(0 if shift == 64 else cell >> step, []).append((cell, size, rows))
        shift, last, open_ = shift - step, open_, {}
        for interval, (below, rows_below, wanted) in last.items():
            edges = []
            for cell, size, rows in within.get(interval, []):
                edges.append((below, rows_below, cell, size, rows))
                below, rows_below = below + size, rows_below + rows
            for k in wanted:
                if not edges:
                    found[k] = (-(1 << 63), 0)
                    continue
                target = k * total / parts
                low, rows_low, cell, size, rows = edges[max(0, bisect_right(edges, target, key=lambda e: e[0]) - 1)]
                here = (target - low, cell << shift, rows_low)
                after = (low + size - target, (cell + 1) << shift, rows_low + rows)
                near = min(here, after)
                if (near[0] <= allowed and shift >= 64 - TEXT_BITS) or shift == 0 or rows == 1:
                    found[k] = near[1:]
                else:
                    open_.setdefault(cell, (low, rows_low, []))[2].append(k)
    return [found[k] for k in range(1, parts)]


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    *,
    tolerance: float = 0.002,
    parts: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, gapless from 0).

    The shards hold nearly equal numbers of bytes, a text counting its UTF-8 bytes plus 1 (NULL as empty).  The order is a
    hash order, so every shard is a mixture of the corpus.  Equal texts are neighbours and share a shard wherever that
    keeps the sizes within ``tolerance``; a larger group is divided.  Rows equal in text and id stay together.

    Every shard is made by several tasks; ``parts`` (by default the number of shuffle partitions) says how many tasks sort
    the rows in all.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = shards * -(-(parts or int(spark.conf.get("spark.sql.shuffle.partitions"))) // shards)
    text, row_id = F.col(text_column), F.col(id_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    splitters = find_splitters(cut(docs.select(sort_key(text, row_id).alias("key"), size.alias("size"))), parts, tolerance)
    bounds = np.array([min(key, (1 << 63) - 1) for key, _ in splitters], np.int64)
    starts = [0, *(rows for _, rows in splitters)]
    per_shard = parts // shards
    ahead = [starts[p] - starts[p - p % per_shard] for p in range(parts)]

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right"))

    docs = docs.drop("shard", "slot")
    key, part = fresh(docs, "key"), fresh(docs, "part")
    placed = docs.withColumn(key, sort_key(text, row_id)).withColumn(part, part_of(key))
    order = Window.partitionBy(part).orderBy(key, row_id, text)
    return (
        placed.withColumn("shard", F.floor(F.col(part) / per_shard).cast("int"))
        .withColumn("slot", F.row_number().over(order) - 1 + F.element_at(F.lit(ahead).cast("array<long>"), F.col(part) + 1))
        .drop(key, part)
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with each text's size and checksum."""
    placed = shard_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
