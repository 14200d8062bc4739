"""Fit small models on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 80, memory: int = 8) -> np.ndarray:
    """Minimise a smooth convex function, given its value and gradient, by the limited-memory BFGS method."""
    x, (value, slope), past = start, loss(start), []
    for _ in range(steps):
        way, used = -slope, []
        for s, y in reversed(past):
            used.append(a := s @ way / (s @ y))
            way = way - a * y
        if past:
            way = way * (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1])
        for (s, y), a in zip(past, reversed(used), strict=True):
            way = way + s * (a - y @ way / (s @ y))
        length = 1.0 if past else 1 / max(1.0, np.abs(slope).sum())
        while length > 1e-12:
            new_value, new_slope = loss(x + length * way)
            if new_value <= value + 1e-4 * length * (slope @ way):
                break
            length /= 2
        else:
            break
        s, y = length * way, new_slope - slope
        if s @ y > 1e-12:
            past = [*past[1 - memory :], (s, y)]
        done = value - new_value < 1e-7 * max(1.0, abs(value))
        x, value, slope = x + s, new_value, new_slope
        if done:
            break
    return x


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, for_training: Column, each: int) -> tuple[DataFrame, dict[int, int]]:
    """At most ``each`` labelled texts of either class (``text``, ``y``), picked by a hash of their ids, and the sizes of the classes.

    ``docs`` and ``labels`` have a column ``doc_id``; ``for_training`` says by it which rows may be learnt from.
    """
    marked = labels.where(for_training & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    sizes = dict(map(tuple, marked.groupBy("y").count().collect()))
    picked = None
    for y in (0, 1):
        some = marked.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        picked = some if picked is None else picked.union(some)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "y"), sizes
