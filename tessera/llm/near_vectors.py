"""Near-duplicate vectors by overlapping clusters.

The vectors are dealt to overlapping clusters, and all pairs inside a cluster are compared.  Vectors that lie in several
clusters tie their findings together.  Links are counted exactly inside the groups that come out, and a sample of vectors
is compared with the whole table to measure recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import cut, small
from tessera.sources.tables import read_table

#: Rows that a task compares at once.
BLOCK = 1000
#: Vectors that recall is measured on.
AUDITED = 200


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def tied_groups(x: np.ndarray, least: float) -> np.ndarray:
    """For each unit vector the first one that it is joined with by links; every pair is compared."""
    root = np.arange(len(x))
    for a in range(0, len(x), 256):
        near = x[a : a + 256] @ x.T >= least
        for row in near[near.sum(1) > 1]:
            linked = root[row]
            low = linked.min()
            if (linked != low).any():
                joined = np.zeros(len(x), bool)
                joined[linked] = True
                root[joined[root]] = low
    return root


def _cluster_links(least: float):
    """Compare the vectors of one cluster; tie every vector to the smallest id that its links lead to."""

    def task(cluster: pa.Table) -> pa.Table:
        ids, x = cluster["id"].to_numpy(), _matrix(cluster["vector"])
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        root = tied_groups(x, least)
        tied = root != np.arange(len(ids))
        return pa.table({"a": ids[root[tied]], "b": ids[tied]})

    return task


def clusters_needed(x: np.ndarray, pivots: np.ndarray, least: float, recall: float) -> int:
    """To how many clusters vectors have to go so that a share of ``recall`` of isolated links lies inside one.

    Every vector of ``x`` is turned towards ten others until the cosine with itself is ``least``: the hardest links to find.
    Vectors that are linked with a pivot are left out, as they lie in large groups, whose members tie each other.
    """
    x = x[(x @ pivots.T).max(1) < least]
    if not len(x):
        return 1

    def ranks(v: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(-(v @ pivots.T), 1), 1)

    own, needed = ranks(x), []
    for k in range(1, 11):
        aside = np.roll(x, k, 0)
        aside = aside - (aside * x).sum(1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        turned = least * x + max(0, 1 - least**2) ** 0.5 * aside
        needed.append(np.maximum(own, ranks(turned)).min(1) + 1)
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def _count_links(least: float):
    """How many of one block's vectors each vector of another block is linked with; copies count."""

    def task(own: pa.Table, others: pa.Table) -> pa.Table:
        near = _matrix(own["vector"]) @ _matrix(others["vector_y"]).T >= least if len(own) and len(others) else np.zeros((len(own), len(others)))
        return pa.table({"id": own["id"], "n": (near @ others["copies_y"].to_numpy()).astype(np.int64)})

    return task


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1; rows that are zero or not finite are left out."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = batch.column(1)
        sizes = np.asarray(pc.list_value_length(vectors)).astype(np.int64)
        values, starts = np.array(vectors.flatten(), float), np.append(0, np.cumsum(sizes))
        # Scaled by the largest component first, so that squares neither overflow nor vanish.
        top = np.maximum.reduceat(np.abs(values), starts[:-1])
        sound = np.isfinite(top) & (top > 0)
        values /= np.repeat(np.where(sound, top, 1), sizes)
        values /= np.repeat(np.sqrt(np.where(sound, np.add.reduceat(values * values, starts[:-1]), 1)), sizes)
        units = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))
        yield pa.RecordBatch.from_arrays([batch.column(0), units], names=["id", "vector"]).filter(pa.array(sound))


def unit_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles, length 1) of the rows whose vector is whole, finite and not zero."""
    given = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return given.where((F.size("v") > 0) & ~F.exists("v", F.isnull)).mapInArrow(_units, "id long, vector array<double>")


def near_vectors(
    table: DataFrame, least: float = 0.9, *, recall: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Groups of near-duplicate vectors: ``id``, ``n_links``, ``component_id``, ``kept``, one row for each row of ``table``.

    Vectors with a cosine of at least ``least`` are linked.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks the row that has it.  Vectors that are NULL, empty or
    zero, or hold NULL or non-finite components, and vectors of another size, are linked with nothing.  Rows without id
    take no part.  Rows that share an id are separate vectors in one group.

    Every vector goes to the clusters of its three nearest pivots, or of more if isolated pairs need them to meet with a
    chance of ``recall``.  If a sample of vectors then shows less than ``recall`` of its links, on average over the groups,
    the search is repeated with twice as many clusters for each vector.
    """
    ids = table.select(F.col(id_column).cast("long").alias("id"))
    sound = unit_vectors(table, id_column, vector_column).where("id is not null")
    copies = cut(sound.groupBy("vector").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("copies")))
    sizes = copies.groupBy(F.size("vector").alias("size")).count().collect()
    counts = None
    for size, n in sorted(map(tuple, sizes)):
        some = copies.where(F.size("vector") == size).select(F.col("first").alias("id"), "vector", "copies")
        found = _linked(some, n, least, recall)
        counts = found if counts is None else counts.union(found)
    if counts is None:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    # The components are of vectors; rows with the same id or the same vector belong together.
    counts = counts.withColumnRenamed("id", "first")
    rows = sound.join(copies.select("vector", "first"), "vector").join(counts, "first")
    rows = rows.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (
        ids.join(rows, "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def _linked(vectors: DataFrame, n: int, least: float, recall: float) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of distinct vectors of one size."""
    # The root of the table's size: as many clusters as vectors in one, at any size.  Pivots are drawn from the rows, so
    # dense places get more of them.
    pivots = _matrix(vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(int(n**0.5) + 1).select("vector").toArrow()["vector"])
    sample = vectors.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(AUDITED).select("id", "vector", "copies").toArrow()
    queries = _matrix(sample["vector"])

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = queries @ _matrix(batch.column(0)).T >= least
            yield pa.RecordBatch.from_arrays([sample["id"].combine_chunks(), pa.array((near @ batch.column(1).to_numpy()).astype(np.int64))], names=["id", "n"])

    truth = vectors.select("vector", "copies").mapInArrow(brute_force, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    truth = cut(truth)
    # The sample may hold few isolated pairs or none, so these are tried on made ones.
    overlap = max(3, clusters_needed(queries, pivots, least, recall))
    while True:
        def deal(batches: Iterator[pa.RecordBatch], overlap: int = overlap) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = np.argsort(-(_matrix(batch.column(1)) @ pivots.T), 1)[:, :overlap]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(near))], names=["id", "vector", "clusters"])

        dealt = vectors.select("id", "vector").mapInArrow(deal, "id long, vector array<double>, clusters array<long>")
        ties = dealt.select("id", "vector", F.explode("clusters").alias("cluster")).groupBy("cluster")
        groups = connected_components(ties.applyInArrow(_cluster_links(least), "a long, b long"))

        # All links lie inside the groups: count them there, block by block.
        members = cut(vectors.join(groups.toDF("id", "component_id"), "id"))
        blocks = members.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        members = members.join(small(cut(blocks)), "component_id")
        block, every = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        own = members.select("component_id", "id", "vector", block.alias("x"), every.alias("y"))
        others = members.select("component_id", "vector", "copies", every, block).toDF("component_y", "vector_y", "copies_y", "x_y", "y_y")
        pairs = own.groupBy("component_id", "x", "y").cogroup(others.groupBy("component_y", "x_y", "y_y"))
        linked = pairs.applyInArrow(_count_links(least), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
        found = vectors.select("id", "copies").join(linked, "id", "left").join(groups.toDF("id", "component_id"), "id", "left")
        found = cut(
            found.select("id", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"), "copies")
        )
        # Every group counts once: a large one would hide what the others lose.
        shares = found.join(truth, "id").where("n > copies").groupBy("component_id").agg(F.avg(F.expr("(n_links + 1 - copies) / (n - copies)")).alias("seen"))
        seen = shares.agg(F.avg("seen")).first()[0]
        if seen is None or seen >= recall or overlap >= len(pivots):
            return found.drop("copies")
        overlap *= 2


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
