"""Keyed selection: one survivor per key, chosen by an explicit total order.

The survivor is taken with ``max`` over a struct of the ordering columns followed
by the payload.  That is a plain aggregate, so Spark combines partially on the
map side before the shuffle: a key holding a third of all rows is reduced to one
row per map task instead of being sorted in one reducer, as a
``row_number()`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    *,
    descending: bool = True,
) -> DataFrame:
    """One row per key: the row that is largest (or smallest) under ``order``.

    ``order`` is compared left to right with NULL lowest; remaining ties are
    broken by the full row, so the result never depends on partitioning.
    Keys keep their column names; the other columns come from the survivor.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"_p_{c}") for c in payload],
    )
    agg = F.max(ordered) if descending else F.min(ordered)
    picked = df.groupBy(*keys).agg(agg.alias("_w"))
    return picked.select(*keys, *[F.col(f"_w._p_{c}").alias(c) for c in payload]).select(*df.columns)
