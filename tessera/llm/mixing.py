"""Mix the sources of a corpus to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import cut, fresh, small, split_words
from tessera.sources.tables import read_table

#: Places of a source that the fractional repetition is measured in before single documents are compared.
CELLS = 4096


def fill_targets(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    ``total`` is shared by weight.  A source whose share is above ``epochs`` times its size is held there, and what it
    can't take is shared by weight among the others, again and again until no share is too large.  If all sources are
    held, the targets stay below ``total``.
    """
    cap = F.col("source_size") * epochs
    level = None
    while True:
        # The level is the target for each unit of weight; a source is held when its cap is below its part of it.
        held = F.lit(False) if level is None else cap <= F.col("weight") * level
        left, weight = sources.agg(
            F.lit(total) - F.coalesce(F.sum(F.when(held, cap)), F.lit(0.0)), F.sum(F.when(~held, F.col("weight")))
        ).first()
        if not weight or (level is not None and left / weight <= level * (1 + 1e-12)):
            break
        level = left / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level or 0))).cast("double"))


def mix_sources(
    docs: DataFrame,
    weigh: Column,
    *,
    share: float = 1.5,
    epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes it.

    ``size`` is the number of words, parted by ASCII white space.  ``weigh`` gives a source's weight from ``place``, its
    place (from 0) among the sources in code-point order, NULL last as a source of its own.  The mix has ``share`` times
    the words of ``docs``, and no source is repeated more than ``epochs`` times.

    A source that is needed r times is taken floor(r) times as a whole, and once more for the documents whose seeded hash
    is below a threshold, chosen so that their words reach the rest of the target to within half a document.  Reruns
    agree.  NULL and empty texts have size 0 and come along as often as the whole source.  Columns of the names above
    are replaced; an empty table gives no rows.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.greatest(F.size(split_words(F.col(text_column))), F.lit(0)).cast("long")
    luck = F.xxhash64(F.lit(seed), F.col(id_column), F.xxhash64(text_column))
    names = {n: fresh(docs, n) for n in ("luck", "key", "whole", "limit")}
    key, lucky = names["key"], names["luck"]
    # A NULL source gets a key of its own, so that plain equality joins find it.
    full = docs.withColumns({"size": size, lucky: luck, key: F.coalesce(F.concat(F.lit("="), source_column), F.lit("~"))})
    rows = cut(full.select(F.col(key).alias("key"), F.col(lucky).alias("luck"), "size"))

    cell = F.pmod("luck", F.lit(CELLS)).cast("int")
    cells = cut(rows.groupBy("key", cell.alias("cell")).agg(F.sum("size").alias("size")))
    sources = cells.groupBy("key").agg(F.sum("size").alias("source_size"))
    # One row for each source.
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy("key")) - 1)
    weighed = cut(placed.select("key", "source_size", weigh.cast("double").alias("weight")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(weighed, share * total, epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = cut(targets.drop("weight"))

    # Whole cells are taken while they fit; in the cell where the rest ends, documents are taken one by one.
    upto = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
    last = (
        before.join(small(targets), "key").where("before <= rest and rest < before + size")
        .select("key", "cell", "before", "rest")
    )
    ending = rows.withColumn("cell", cell).join(F.broadcast(last) if targets.limit(100_001).count() <= 100_000 else last, ["key", "cell"])
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("luck"))
    limits = ending.withColumn("reached", reached).where(F.col("reached") - F.col("size") / 2 <= F.col("rest"))
    limits = limits.groupBy("key", "cell").agg(F.max("luck").alias("limit"))
    limits = last.select("key", "cell").join(limits, ["key", "cell"], "left")
    plan = cut(targets.join(limits, "key", "left").select("key", "source_size", "target", "whole", "cell", "limit"))

    plan = plan.withColumnsRenamed({"key": key, "whole": names["whole"], "limit": names["limit"], "cell": fresh(docs, "cell")})
    place, end = F.pmod(lucky, F.lit(CELLS)), F.col(fresh(docs, "cell"))
    more = (place < end) | ((place == end) & (F.col(lucky) <= F.col(names["limit"])))
    return (
        full.join(small(plan), key)
        .withColumn("copies", (F.col(names["whole"]) + F.coalesce(more, F.lit(False)).cast("int")).cast("int"))
        .drop(*names.values(), fresh(docs, "cell"))
    )


def three_one_two() -> Column:
    """Weights 3, 1, 2 and again from the start."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") % 3 + 1).cast("int"))


def repeat_to_targets(docs: DataFrame, weigh: Column, **options) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs`` with all their columns, each as often as the mix takes it."""
    # Columns that have the name of a working column step aside until the end.
    aside = {c: fresh(docs, f"own_{c}") for c in docs.columns if c.lower() in ("size", "source_size", "target", "copies")}
    mixed = mix_sources(docs.withColumnsRenamed(aside), weigh, **options).where("copies > 0")
    repeated = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes: 150% of the corpus, a source at most twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, three_one_two())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
