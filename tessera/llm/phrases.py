"""Mine phrases whose words stand together unusually often, by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle.  Words are counted from the first shard on.  A longer phrase is
counted from the scan after both its shorter parts have become frequent, until it has seen every shard once.  Pairs of common
words thus start while rarer words are still being counted, and phrases with a rare part are never counted at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import cut
from tessera.llm.words import U, mix, prefix_sums, span_hashes, text_slices
from tessera.session import work_dir
from tessera.sources.tables import read_table

#: Shards of one cycle.
SHARDS = 4
#: Frequent phrases are remembered by this many bits of their hash: one byte for each of 16 million slots, however large the
#: corpus.  A rare phrase in a frequent one's slot is counted for nothing, but changes no result.  The longest phrases, which
#: are no part of others, have slots of their own.
SLOT_BITS = 24
_NEVER = 255
#: Bytes of text that are hashed at once, and phrases that are collected before they leave a task.
_TEXT, _PHRASES = 1 << 22, 1 << 22
#: Hashes that are packed into one row, and bytes of text for each bucket of hashes, so that a bucket fits into a task.
_PACK, _BUCKET = 1 << 12, 1 << 26
_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[32, 9]] = True
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, the piece it stands in, and its text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~(_BLANK | _BREAK)[data]
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[: len(data)])) + 1
    pieces = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    texts = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, pieces + texts, texts


def _phrases(data: np.ndarray, offsets: np.ndarray, tongues: np.ndarray, longest: int) -> Iterator[tuple]:
    """For each length: the phrases' hashes, their first words (by number), and the words themselves."""
    words = _words(data, offsets)
    starts, ends, pieces, texts = words
    single = span_hashes(prefix_sums(data, fold_case=True), starts, ends)
    keys, firsts = mix(single + tongues[texts]), np.arange(len(starts))
    yield keys, firsts, words
    for size in range(2, longest + 1):
        keys = mix(keys[:-1] * U(0x9E3779B97F4A7C15) + single[size - 1 :]) if len(keys) else keys
        same = pieces[: len(keys)] == pieces[size - 1 :]
        yield np.where(same, keys, U(0)), np.flatnonzero(same), words


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> U(64 - SLOT_BITS)).astype(np.int64)


def _packed(since: np.ndarray) -> bytes:
    """Few slots are taken at first, so the table is sent around compressed."""
    return zlib.compress(since.tobytes(), 1)


def _opened(reached) -> np.ndarray:
    return np.frombuffer(zlib.decompress(reached.value), np.uint8).reshape(2, -1)


def _scan(step: int, shards: int, longest: int, least: int, bits: int, reached):
    """Collect the hashes of the phrases that are active in this step and not yet known to be frequent.

    Hashes are dealt into buckets by their first ``bits``; the next 32 are packed.  ``least`` copies of a hash tell as much as more.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since, found, held = _opened(reached), ([], []), 0

        def packed() -> Iterator[pa.RecordBatch]:
            for whole, parts in enumerate(found):
                if not parts:
                    continue
                keys = np.sort(np.concatenate(parts) >> U(32 - bits))
                keys = np.append(keys[:least], keys[least:][keys[least:] != keys[:-least]])
                buckets = (keys >> U(32)).astype(np.int32)
                edges = np.unique(np.concatenate([np.flatnonzero(np.diff(buckets)) + 1, np.arange(0, len(keys), _PACK), [len(keys)]]))
                body = [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(keys.astype(np.uint32))]
                rows = len(edges) - 1
                columns = [pa.array(buckets[edges[:-1]]), pa.array(np.full(rows, whole, np.int8)), pa.Array.from_buffers(pa.binary(), rows, body)]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "whole", "keys"])

        for batch in batches:
            tongues = batch.column(1).to_numpy().view(np.uint64)
            for begin, end, data, offsets in text_slices(batch.column(0), _TEXT):
                parts = None
                for size, (keys, firsts, _) in enumerate(_phrases(data, offsets, tongues[begin:end], longest), 1):
                    whole = int(size == longest)
                    if size == 1:
                        active = firsts if step < shards else firsts[:0]
                    else:
                        start = 1 + np.maximum(parts[firsts], parts[firsts + 1])
                        active = firsts[(start <= step) & (step < start + shards)]
                    parts = since[whole][_slots(keys)].astype(np.int64)
                    active = active[parts[active] == _NEVER]
                    if len(active):
                        found[whole].append(keys[active])
                        held += len(active)
                if held > _PHRASES:
                    yield from packed()
                    found, held = ([], []), 0
        yield from packed()

    return task


def _often(least: int, bits: int):
    """The slots of the hashes that occur ``least`` times or more in a bucket."""

    def group(key: tuple, rows: pa.Table) -> pa.Table:
        bucket, whole = (k.as_py() for k in key)
        keys = np.sort(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32))
        last = keys[least - 1 :]
        often = last[last == keys[: len(last)]].astype(np.uint64) | U(bucket << 32)
        slots = np.unique(often >> U(32 + bits - SLOT_BITS)).astype(np.int32)
        return pa.table({"whole": np.full(len(slots), whole, np.int8), "slot": slots})

    return group


def _named(longest: int, reached):
    """Count frequent phrases by their text; the phrase without words stands for all words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _opened(reached)
        for batch in batches:
            tongues = batch.column(1).to_numpy().view(np.uint64)
            for begin, end, data, offsets in text_slices(batch.column(0), _TEXT):
                langs = batch.column(2).slice(begin, end - begin)
                for size, (keys, firsts, words) in enumerate(_phrases(data, offsets, tongues[begin:end], longest), 1):
                    starts, ends, _, texts = words
                    if size == 1:
                        # All words in a row, each with one blank behind it.
                        lengths = ends - starts + 1
                        places = np.cumsum(lengths) - lengths
                        plain = _LOWER[data[np.minimum(np.repeat(starts - places, lengths) + np.arange(lengths.sum()), len(data) - 1)]] if len(starts) else data[:0]
                        plain[places + lengths - 1] = 32
                        n = np.bincount(texts, minlength=end - begin)
                        yield pa.RecordBatch.from_arrays(
                            [langs, pa.array([""] * len(n)), pa.array(np.zeros(len(n), np.int8)), pa.array(n)], names=["lang", "phrase", "size", "n"]
                        )
                    often = firsts[since[int(size == longest)][_slots(keys[firsts])] < _NEVER]
                    _, one, n = np.unique(keys[often], return_index=True, return_counts=True)
                    first = often[one]
                    a, b = places[first], places[first + size - 1] + lengths[first + size - 1] - 1
                    total = np.append(0, np.cumsum(b - a))
                    body = plain[np.repeat(a - total[:-1], b - a) + np.arange(total[-1])]
                    phrase = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(total.astype(np.int64)), pa.py_buffer(body)).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(texts[first])), phrase, pa.array(np.full(len(first), size, np.int8)), pa.array(n)],
                        names=["lang", "phrase", "size", "n"],
                    )

    return task


def frequent_phrases(texts: DataFrame, *, least: int = 10, longest: int = 3, shards: int = SHARDS) -> DataFrame:
    """Phrases of one to ``longest`` words that occur ``least`` times or more in their language.

    ``texts`` has ``lang`` (not NULL) and ``text``.  Returns ``lang``, ``phrase`` (words with single blanks between them),
    ``size`` (words) and ``n``.  A row with ``size`` 0 for each language holds the number of all its words.
    """
    spark, folder = texts.sparkSession, work_dir(texts.sparkSession, "phrases")
    shard = F.pmod(F.xxhash64("text", "lang"), F.lit(shards)).alias("shard")
    dealt = texts.where(F.length("text") > 0).select("text", F.xxhash64("lang").alias("tongue"), "lang", shard)
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/texts")
    stored = spark.read.schema(dealt.schema).parquet(f"{folder}/texts")

    size = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(32, max(6, (size // _BUCKET).bit_length()))
    since = np.full((2, 1 << SLOT_BITS), _NEVER, np.uint8)
    step, last = 0, 0
    while step < shards or step <= last + shards:
        reached = spark.sparkContext.broadcast(_packed(since))
        given = stored.where(F.col("shard") == step % shards).select("text", "tongue")
        found = given.mapInArrow(_scan(step, shards, longest, least, bits, reached), "bucket int, whole byte, keys binary")
        found.write.parquet(f"{folder}/step={step}")
        reached.destroy()
        # No phrase is counted for longer than one cycle.
        cycle = [f"{folder}/step={s}" for s in range(max(0, step - shards + 1), step + 1)]
        counted = spark.read.schema(found.schema).parquet(*cycle).groupBy("bucket", "whole")
        slots = counted.applyInArrow(_often(least, bits), "whole byte, slot int").toArrow()
        whole, slot = slots["whole"].to_numpy(), slots["slot"].to_numpy()
        new = since[whole, slot] == _NEVER
        since[whole[new], slot[new]] = step
        if (whole[new] == 0).any():
            last = step
        step += 1
    reached = spark.sparkContext.broadcast(_packed(since))
    named = stored.select("text", "tongue", "lang").mapInArrow(_named(longest, reached), "lang string, phrase string, size byte, n long")
    frequent = cut(named.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)))
    reached.destroy()
    return frequent


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(15,0)")


def collocations(docs: DataFrame, *, least: int = 10, longest: int = 3, inside: int = 50, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Score the frequent phrases of each language by how much their parts belong together.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks; phrases have 2 to ``longest`` words and never cross
    a split.  A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000000 * a * a / (l * r))``; its weakest cut counts, the earlier one of equals.  A phrase is left out if a longer
    frequent phrase that contains it occurs at least ``inside`` percent as often.  ``n`` is the number of words in the language.

    NULL texts count as empty, a NULL language as ``und``.  Repeated rows count each time.  Numbers are exact up to 10**15
    occurrences.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    found = frequent_phrases(texts, least=least, longest=longest)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    runs = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    if runs:
        held = F.explode(F.array(*[F.when(F.lit(start + size - 1) <= F.col("size"), F.when(F.lit(size) < F.col("size"), part(start, size))) for start, size in runs]))
        longer = phrases.select("lang", held.alias("phrase"), "a").where("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        phrases = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("size"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumns({"aa": F.lit(1_000_000).cast("decimal(7,0)") * (_exact("a") * _exact("a")), "lr": _exact("l") * _exact("r")})
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut"))
    totals = found.where("size = 0").select("lang", "n")
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, first: int = 2000, **options) -> DataFrame:
    """The ``first`` best collocations of each language with their ``rank``: by score, then frequency, then text."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = collocations(docs, **options).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # The best of each part first, so that no task sorts all phrases of a language.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    ranked = top_collocations(read_table(spark, root, "documents").select("text", "lang"))
    return ranked.withColumn("rank", F.col("rank").cast("long"))
