"""Find the chunks of text that answer a question, by the rare words they share with it.

An inverted index has one row per term and chunk, weighted by how often the chunk has the term for its length (BM25).  A term
is a pair of neighbouring characters, since Japanese has no spaces between words; a number or a Latin word counts as one character.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalized_name

# How soon repeats of a term stop to count, and how much long chunks are held back: the usual settings of this ranking.
REPEATS, LENGTH = 1.2, 0.75


def terms(text: Column | str) -> Column:
    """All terms of a text, repeats included; none for NULL.  Width, case and punctuation don't matter."""
    units = F.regexp_extract_all(normalized_name(text), F.lit(r"[0-9a-z]+|[\p{L}\p{N}ー]"), F.lit(0))
    pairs = F.zip_with(units, F.slice(units, 2, F.greatest(F.size(units), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.array_compact(F.coalesce(pairs, F.array().cast("array<string>")))


def build_index(chunks: DataFrame, ids: Sequence[str], text: str = "text") -> DataFrame:
    """Postings ``term``, ``ids``, ``weight``.  Rarer terms weigh more.  Store the result before searching it."""
    words = chunks.select(*ids, terms(text).alias("_terms")).withColumn("_n", F.size("_terms")).checkpoint()
    total = words.agg(F.count(F.lit(1)).alias("chunks"), F.avg("_n").alias("length")).first()
    mean = total["length"] or 1.0
    counted = words.select(*ids, "_n", F.explode("_terms").alias("term")).groupBy(*ids, "_n", "term").agg(F.count(F.lit(1)).alias("_tf"))
    known = counted.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    rarity = known.select("term", F.log1p((total["chunks"] - F.col("_df") + 0.5) / (F.col("_df") + 0.5)).alias("rarity"))
    share = F.col("_tf") * (REPEATS + 1) / (F.col("_tf") + REPEATS * (1 - LENGTH + LENGTH * F.col("_n") / F.lit(mean)))
    return counted.join(rarity, "term").select("term", *ids, "rarity", (share * F.col("rarity")).alias("weight"))


def search(questions: DataFrame, index: DataFrame, chunks: DataFrame, ids: Sequence[str], *, question_id: str, text: str, k: int = 3) -> DataFrame:
    """The best ``k`` chunks per question: ``question_id``, ``rank`` and ``ids``; ties go to the smaller ids.

    A chunk is considered if it has one of the question's telling terms: the rarest ones, which carry half of its weight.  So
    words that nearly every chunk has never pair a question with the whole corpus.  If fewer than ``k`` chunks qualify, the
    first chunks in the order of their ids fill the ranks.  Questions that are NULL have no rows.
    """
    asked = questions.where(F.col(text).isNotNull()).select(question_id, terms(text).alias("_terms"))
    rarity = index.groupBy("term").agg(F.max("rarity").alias("rarity"))
    wanted = asked.select(question_id, F.explode(F.array_distinct("_terms")).alias("term")).join(rarity, "term")
    by_question = Window.partitionBy(question_id)
    before = F.sum("rarity").over(by_question.orderBy(F.desc("rarity"), "term")) - F.col("rarity")
    wanted = wanted.withColumn("_telling", before < F.sum("rarity").over(by_question) / 2).checkpoint()

    found = wanted.where("_telling").select(question_id, "term").join(index, "term").select(question_id, *ids).distinct()
    pairs = found.join(wanted.select(question_id, "term"), question_id)
    scored = pairs.join(index.select("term", *ids, "weight"), ["term", *ids]).groupBy(question_id, *ids)
    scored = scored.agg(F.round(F.sum("weight"), 6).alias("_score"))

    first = chunks.select(*ids).orderBy(*ids).limit(k).collect()
    fill = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in ids]) for row in first]) if first else None
    if fill is not None:
        spare = asked.select(question_id, F.explode(fill).alias("_c")).select(question_id, "_c.*", F.lit(-math.inf).alias("_score"))
        scored = scored.unionByName(spare).groupBy(question_id, *ids).agg(F.max("_score").alias("_score"))
    best = Window.partitionBy(question_id).orderBy(F.desc("_score"), *ids)
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(question_id, "rank", *ids)
