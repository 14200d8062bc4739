"""Near-duplicate documents by SetSketch registers, banding, likelihood estimates and exact confirmation.

Every document's shingle set is summarised in 128 registers.  A register holds the exponent of an exponentially
distributed minimum, cut to one byte: sketches of two sets merge by the larger register, and two registers agree about
as often as the sets overlap.  Documents that agree in eight registers of a band become candidates, the registers of a
candidate pair give a maximum-likelihood estimate of the similarity, and plausible pairs are confirmed on their full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import cut, fresh, small
from tessera.llm.words import U, mix, shingle_sets
from tessera.sources.tables import read_table

REGISTERS = 128
#: Base of the exponents and rate of the exponential distribution.
BASE, RATE = 1.2, 20.0
BAND = 8
#: The registers of each band: two different groupings of all registers.  At a similarity of 0.85 a pair agrees in a
#: band with probability 0.3.  As both groupings hold the same registers, all 32 bands miss it about once in 10,000 times.
BANDS = np.concatenate([np.arange(REGISTERS), np.random.default_rng(11).permutation(REGISTERS)]).reshape(-1, BAND)
#: Texts that one task compares with as many others.
BLOCK = 1000
_SEEDS = np.random.default_rng(7).integers(0, 1 << 32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch of a set of 64-bit hashes: one byte for each register, 0 throughout for the empty set."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (hashes >> U(32)).astype(np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (short[i : i + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint8)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches (one pair a row) whose set sizes are known."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 129)[None, :]
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = p(u - v * j), p(v - u * j)
    chance = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(np.maximum(1 - up - down, 1e-9))
    return j[0, np.where(j <= np.minimum(u / v, v / u) + 1 / 128, chance, -np.inf).argmax(1)]


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, marks, sketch = [], [], []
            for hashes in shingle_sets(batch.column(1), width):
                n.append(len(hashes))
                marks.append((hashes.sum(), mix(hashes ^ U(0x5BF03635)).sum()))
                sketch.append(registers(hashes))
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            # Eight registers are the eight bytes of one long.
            bands = np.take(np.array(sketch, np.uint8).reshape(-1, REGISTERS), BANDS.ravel(), axis=1).view(np.int64)
            places = np.arange(0, bands.size + 1, len(BANDS), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.ListArray.from_arrays(pa.array(places), pa.array(bands.ravel()))],
                names=["id", "n", "mark_a", "mark_b", "bands"],
            )

    return run


def _plausible(threshold: float):
    """Keep pairs whose estimate lies at most four standard errors below the threshold."""
    least = threshold - 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.asarray(batch.column(c).flatten()).reshape(-1, len(BANDS))[:, : REGISTERS // BAND] for c in (2, 3)]
            a, b = (np.ascontiguousarray(x).view(np.uint8) for x in own)
            likely = estimate_similarity(a, b, np.asarray(batch.column(4)), np.asarray(batch.column(5))) >= least
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(likely))

    return run


def _confirmed(width: int, percent: int):
    """Keep pairs whose full shingle sets have an intersection of at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _links_between(width: int, percent: int):
    """Compare every text of one block with every text of another; for each, one link into every other group."""

    def run(apart: pa.Table, rest: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rest["text_y"], width))
        sizes = np.array([len(s) for s in sets])
        ids, groups = rest["id_y"].to_numpy(), rest["group_y"].to_numpy()
        hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
        a, b = [], []
        for x, group, own in zip(apart["id"].to_pylist(), apart["group"].to_pylist(), shingle_sets(apart["text"], width), strict=True):
            first = np.searchsorted(hashes, own)
            counts = np.searchsorted(hashes, own, "right") - first
            # The places of all occurrences of the text's shingles, range after range.
            places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            both = np.bincount(owners[places], minlength=len(sets))
            linked = np.flatnonzero((both > 0) & (100 * both >= percent * (sizes + len(own) - both)) & (groups != group))
            linked = linked[np.unique(groups[linked], return_index=True)[1]]
            a += [x] * len(linked)
            b += ids[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near-duplicate texts: ``id``, ``n_shingles``, ``component_id``, ``kept``, one row for each row of ``docs``.

    Two texts are linked if the intersection of their ``width``-word shingle sets is at least ``percent`` hundredths of
    the union.  ``component_id`` is the smallest id reachable by links and ``kept`` marks the row that has it.  Words are
    parted by ASCII white space, A-Z count as a-z, and a text of fewer words is one shingle.

    NULL, empty and blank texts are linked with nothing.  Rows that share an id count as one document.  A row without id
    takes the component of its copies; it is kept only if none of them has an id.  Other columns are not read.

    Equal sets are merged before the search, so a large group of copies costs one row for each map task.  In a bucket of
    equal bands, every member is compared with the most typical one, and then only members that are still in another
    component than that one are compared with the rest.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = cut(texts.mapInArrow(_sketches(width), "id long, n long, mark_a long, mark_b long, bands array<long>"))
    sets = cut(
        found.where("n > 0").groupBy("mark_a", "mark_b")
        .agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    distinct = sets.where("first is not null").select(F.col("first").alias("id"), "n", "bands")

    banded = distinct.select("id", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("others")).where("others > 1")
    members = cut(banded.join(shared, ["band", "value"]).select(F.xxhash64("band", "value").alias("bucket"), "id", "others"))
    # The text that most others agree with is the least changed of its copies: the best one to compare them with.
    wanted = cut(members.groupBy("id").agg(F.sum("others").alias("agreed")))
    members = members.drop("others").join(small(wanted), "id")
    centres = members.groupBy("bucket").agg(F.max(F.struct("agreed", "id")).alias("most")).select("bucket", F.col("most.id").alias("centre"))
    members = cut(members.drop("agreed").join(centres, "bucket"))
    wanted = wanted.select("id")
    bodies = cut(texts.join(small(wanted), "id"))
    sketches = cut(distinct.join(small(wanted), "id"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are linked, by estimate and then by the full sets."""
        a, b = (sketches.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bands").alias(f"bands_{k}")) for k in "ab")
        likely = pairs.join(a, "a").join(b, "b").select("a", "b", "bands_a", "bands_b", "n_a", "n_b")
        likely = cut(likely.mapInArrow(_plausible(percent / 100), "a long, b long"))
        a, b = (bodies.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
        with_texts = likely.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
        return cut(with_texts.mapInArrow(_confirmed(width, percent), "a long, b long").distinct())

    near = links(members.where("id <> centre").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    groups = connected_components(near)

    # Members that are still apart from their centre's group are compared with all that have the same centre, in blocks.
    own = members.select("centre", "id").distinct()
    own = own.join(groups.toDF("id", "group"), "id", "left").join(groups.toDF("centre", "main"), "centre", "left")
    own = cut(own.select("centre", "id", F.coalesce("group", "id").alias("group"), F.coalesce("main", "centre").alias("main")))
    blocks = own.groupBy("centre").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("all"), F.ceil(F.count_if(F.expr("group <> main")) / BLOCK).cast("int").alias("apart")
    )
    own = own.join(small(cut(blocks.where("apart > 0"))), "centre").join(bodies, "id")
    block = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    apart = own.where("group <> main").select("centre", "id", "group", "text", block("apart").alias("x"), every("all").alias("y"))
    rest = own.select("centre", "id", "group", "text", every("apart"), block("all")).toDF("centre_y", "id_y", "group_y", "text_y", "x_y", "y_y")
    pairs = apart.groupBy("centre", "x", "y").cogroup(rest.groupBy("centre_y", "x_y", "y_y"))
    further = cut(pairs.applyInArrow(_links_between(width, percent), "a long, b long"))
    if not further.isEmpty():
        groups = connected_components(near.union(further))

    by_set = sets.join(groups.toDF("first", "component"), "first", "left")
    by_set = by_set.select("mark_a", "mark_b", F.coalesce("component", "first").alias("component"))
    return (
        found.drop("bands").join(by_set, ["mark_a", "mark_b"], "left")
        .select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id, then by a hash of the text.

    Rows are judged by their own text, also if they share an id with others.  A row without id stays only if none of its
    near-duplicates has one.  Rows with NULL, empty and blank texts stay.
    """
    own_id, text = F.col(options.pop("id_column", "doc_id")), F.col(options.pop("text_column", "text"))
    # Rows with the same id and text share a key; a missing id differs from any given one.
    key, row = F.xxhash64(own_id.isNull(), own_id, text), fresh(docs, "row_key")
    keyed = docs.select(key.alias("key"), own_id.cast("long").alias("own"), text.alias("text"))
    groups = near_duplicates(keyed, id_column="key", text_column="text", **options).where("n_shingles > 0")
    groups = cut(groups.groupBy("id").agg(F.min("component_id").alias("component"), F.count("*").alias("copies")))
    ids = keyed.groupBy("key").agg(F.min("own").alias("own"))
    first = F.min(F.struct(F.col("own").isNull().alias("unnamed"), "own", F.col("id").alias("key"))).alias("first")
    kept = groups.join(ids, F.col("id") == F.col("key")).groupBy("component").agg(first).select("first.key")
    gone = cut(groups.select(F.col("id").alias("key")).join(kept, "key", "left_anti"))
    again = cut(groups.where("copies > 1").select(F.col("id").alias("key")).join(gone, "key", "left_anti"))

    rows = docs.withColumn(row, key).join(small(gone.toDF(row)), row, "left_anti")
    if again.isEmpty():
        return rows.select(docs.columns)
    again = small(again.toDF(row))
    one = rows.join(again, row, "left_semi").groupBy(row).agg(F.first(F.struct(*docs.columns)).alias("one")).select("one.*")
    return rows.join(again, row, "left_anti").select(docs.columns).union(one)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of at least 0.85."""
    found = near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")
