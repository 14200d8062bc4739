"""Find benchmark passages in a corpus by spaced-seed hashing.

A spaced seed hashes only some of the words in a window, so two windows still meet if the words between were replaced.
All windows of the benchmark and of the documents are hashed; equal hashes line a document up with an item, and the words
along that line are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.frames import cut, fresh, small, split_words
from tessera.sources.tables import read_table

#: Places of the words that count, from the start of a window.  Each mask ignores other places.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 2, 3, 5, 6, 8), (0, 1, 3, 4, 5, 8))
SPAN = 9
#: Words that have to agree among SPAN neighbours for a passage, and words of a passage that count whatever the item's length.
AGREED, LONG = 6, 30


def words(text: Column) -> Column:
    """Lower-case words of a text, parted by white space and punctuation; never NULL."""
    return split_words(F.lower(F.coalesce(text, F.lit(""))), also='.,;:!?()"')


def _seeds(hashes: str, span: int = SPAN) -> Column:
    """The place and hash of every window for every mask, of an array of word hashes."""
    def at(mask: int, places: tuple[int, ...]) -> Column:
        return F.transform(
            F.when(F.size(hashes) >= span, F.sequence(F.lit(0), F.size(hashes) - span)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(mask), *[F.get(hashes, i + p) for p in places]).alias("seed")),
        )

    return F.concat(*[at(k, mask) for k, mask in enumerate(MASKS)])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    least: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``id``, ``item_id``, ``start`` (first word of the passage), ``overlap``.

    ``benchmark`` has ``item_id`` and ``text``.  ``overlap`` is the largest share of an item's words that stand at the
    same distances in the document; pairs with ``least`` or more are returned, one row each.  Words are compared without
    regard to case and punctuation.  Replaced words are tolerated.  Passages that inserted or missing words have moved
    against each other, by up to the item's length, are added up.  A passage of 30 words with few replaced ones is returned
    however long the item is.  An item of fewer than nine words has to occur as a whole.  NULL, empty and blank texts match nothing.  Rows
    with the same id are taken together, and rows without id are reported under NULL.
    """
    items = cut(benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct())
    hashed = items.withColumn("hashes", F.transform("item", lambda w: F.xxhash64(w)))
    wanted = hashed.where(F.size("item") >= SPAN).select("item_id", F.inline(_seeds("hashes")).alias("place", "seed"))
    wanted = cut(wanted.groupBy("seed").agg(F.collect_set(F.struct("item_id", "place")).alias("places")))

    texts = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    seeds = texts.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select("id", F.inline(_seeds("hashes")))
    met = seeds.join(small(wanted, lists="places"), "seed").select("id", F.inline("places").alias("item_id", "place"), "at")
    lines = met.select("id", "item_id", (F.col("at") - F.col("place")).alias("start")).distinct()

    short = cut(items.where(F.size("item") < SPAN))
    if not short.isEmpty():
        lines = lines.union(_whole_short_items(texts, short))
    lines = cut(lines)

    # The texts that were met are read again; the words of an item are compared with those that stand in line with them.
    named = docs.select(F.col(id_column).alias("own"), F.col(text_column).alias("text"))
    lined = named.join(small(lines), F.col("own").eqNullSafe(F.col("id"))).withColumn("words", words(F.col("text")))
    lined = lined.join(small(items, lists="item"), "item_id")
    here = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.size("item") + F.least("start", F.lit(0)))
    skipped = F.greatest(-F.col("start"), F.lit(0))
    there = F.slice("item", skipped + 1, F.size("item"))
    same = F.zip_with(here, there, lambda x, y: F.coalesce(x == y, F.lit(False)))
    lined = lined.select("id", "item_id", "start", F.size("item").alias("size"), skipped.alias("skipped"), same.alias("same"))
    # Places of the item's words that agree, and those of them that stand in a passage and not alone.
    agreed = F.array_compact(F.transform("same", lambda x, i: F.when(x, i + F.col("skipped"))))
    lined = cut(lined.select("id", "item_id", "start", "size", agreed.alias("agreed")))
    close = lambda i: reduce(Column.__or__, [
        F.coalesce(F.when(i >= k, F.get("agreed", i - k + AGREED - 1) - F.get("agreed", i - k) < SPAN), F.lit(False)) for k in range(AGREED)
    ])
    lined = lined.withColumn("passage", F.filter("agreed", lambda _, i: close(i)))
    near = Window.partitionBy("id", "item_id").orderBy(F.col("start") / F.col("size")).rangeBetween(0, 1)
    lined = lined.withColumn("together", F.size(F.array_distinct(F.flatten(F.collect_list("passage").over(near)))))
    alone = F.size("agreed")
    found = lined.select(
        "id", "item_id", "start", alone.alias("alone"), (F.greatest(alone, "together") / F.col("size")).alias("overlap"), F.size("passage").alias("long")
    ).where((F.col("overlap") >= least) | (F.col("long") >= LONG))
    best = found.groupBy("id", "item_id").agg(F.max(F.struct("overlap", "alone", (-F.col("start")).alias("ahead"))).alias("best"))
    return best.select("id", "item_id", (-F.col("best.ahead")).alias("start"), "best.overlap")


def _whole_short_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where items of fewer than nine words occur, by the hash of all their words; one pass for each length."""
    found = []
    for (length,) in items.select(F.size("item")).distinct().collect():
        wanted = items.where(F.size("item") == length).select("item_id", F.xxhash64(F.array_join("item", " ")).alias("seed"))
        runs = F.transform(
            F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("start"), F.xxhash64(F.array_join(F.slice("words", i + 1, length), " ")).alias("seed")),
        )
        found.append(texts.select("id", F.inline(runs)).join(small(wanted), "seed").select("id", "item_id", "start"))
    return reduce(DataFrame.union, found).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = cut(benchmark_overlaps(docs, benchmark, **options).select("id").distinct())
    key = fresh(docs, "found")
    return docs.join(small(found.toDF(key)), F.col(options.get("id_column", "doc_id")).eqNullSafe(F.col(key)), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items and how much of each it has."""
    found = benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
