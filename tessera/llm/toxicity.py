"""Toxic texts by a linear classifier over character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fitting import labelled_sample, minimise
from tessera.llm.frames import cut, fresh
from tessera.llm.words import U, text_slices
from tessera.sources.tables import read_table

#: Lengths of the n-grams, in bytes, and bits of a hashed feature.
LENGTHS = (5, 8)
FEATURE_BITS = 21
#: Labelled texts of either class that a model is fitted on at most.
SAMPLE = 1000
#: Strength of the penalty on squared weights.
RIDGE = 2.0
#: Letters in lower case; everything else in ASCII is a blank, so that punctuation doesn't hide a word.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[128:] = np.arange(128, 256)


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The n-grams of every text: first row, end row, then row (from 0) and hashed feature of each n-gram."""
    for first, end, data, offsets in text_slices(column):
        # A blank at both ends of each text, so that its first and last word look like any other.
        n = len(offsets) - 1
        padded = np.full(len(data) + 2 * n, 32, np.uint8)
        row = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
        padded[np.arange(len(data)) + 2 * row + 1] = _PLAIN[data]
        row = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets) + 2)
        packed, rows, found = padded.astype(np.uint64), [], []
        for length in range(2, max(LENGTHS) + 1):
            packed = packed[:-1] << U(8) | padded[length - 1 :]
            if length in LENGTHS:
                inside = row[: len(packed)] == row[length - 1 :]
                rows.append(row[: len(packed)][inside])
                found.append((((packed + U(length)) * U(0x9E3779B97F4A7C15)) >> U(64 - FEATURE_BITS)).astype(np.int32)[inside])
        yield first, end, np.concatenate(rows), np.concatenate(found)


def _distinct(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows.astype(np.int64) << FEATURE_BITS | found)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The features that count, in ascending order, their weights, and the score (in log odds) of a text without them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        counts = np.zeros(1 << FEATURE_BITS, bool)
        counts[self.features] = True
        out = np.full(len(column), self.bias)
        for first, end, rows, found in features(column):
            used = counts[found]
            rows, found = _distinct(rows[used], found[used])
            out[first:end] += np.bincount(rows, self.weights[np.searchsorted(self.features, found)], end - first)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def _telling(table: DataFrame, texts: dict[int, int]) -> DataFrame:
    """``table`` (``grams``, ``y``) with only the n-grams that can tell the classes apart; ``texts`` has the rows of each class.

    N-grams in fewer than three texts, or about as frequent in both classes, can't.  They are most of all n-grams, so they
    are left out before the sample is gathered in one place.
    """
    counts = table.select("y", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("often"), F.sum("y").alias("toxic"))
    lift = F.log((F.col("toxic") + 1) / (texts[1] + 2)) - F.log((F.col("often") - F.col("toxic") + 1) / (texts[0] + 2))
    telling = np.zeros(1 << FEATURE_BITS, bool)
    telling[counts.where((F.col("often") >= 3) & (F.abs(lift) >= 1)).select("gram").toArrow()["gram"].to_numpy()] = True
    packed = np.packbits(telling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.unpackbits(packed).astype(bool)
        for batch in batches:
            grams = np.asarray(batch.column(0).flatten())
            used = telling[grams]
            ends = np.append(0, np.cumsum(np.asarray(pc.list_value_length(batch.column(0)))))
            places = np.append(0, np.cumsum(used))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(places), pa.array(grams[used])), batch.column(1)], names=["grams", "y"])

    return table.mapInArrow(run, "grams array<int>, y int")


def fit_toxicity(docs: DataFrame, labels: DataFrame, for_training=None, *, each: int = SAMPLE) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``each`` labelled texts of either class.

    The log-count ratio of an n-gram compares how often toxic and other texts contain it.  The classifier is a ridge
    logistic regression on presence times ratio, with the classes weighted as in ``labels``; n-grams with next to no
    weight are then left out and the rest fitted again.  Without texts of both classes, the score is the share of toxic
    labels (0 if there are none).
    """
    for_training = F.lit(True) if for_training is None else for_training
    sample, sizes = labelled_sample(docs, labels, "toxic", for_training, each)

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, found in features(batch.column(0)):
                rows, found = _distinct(rows, found)
                places = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(places), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([grams, batch.column(1).slice(first, end - first)], names=["grams", "y"])

    stored = cut(sample.withColumn("y", F.col("y").cast("int")).mapInArrow(distinct_features, "grams array<int>, y int"))
    texts = dict(map(tuple, stored.groupBy("y").count().collect()))
    if len(texts) < 2:
        share = min(max(sizes.get(1, 0) / max(1, sum(sizes.values())), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    table = _telling(stored, texts).toArrow()
    y = table["y"].to_numpy().astype(float)
    grams = table["grams"].combine_chunks()
    lengths = np.asarray(pc.list_value_length(grams))
    own, starts = np.asarray(grams.flatten()), np.append(0, np.cumsum(lengths))
    classes = np.array([sizes[0] / (y == 0).sum(), sizes[1] / (y == 1).sum()])[y.astype(int)]
    classes /= classes.mean()

    def fit(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        used = np.flatnonzero(keep[own])
        names, place = np.unique(own[used], return_inverse=True)
        rows = np.searchsorted(starts, used, "right") - 1
        toxic = np.bincount(place, y[rows], len(names))
        clean = np.bincount(place, 1 - y[rows], len(names))
        ratio = np.log((toxic + 1) / (y.sum() + 2)) - np.log((clean + 1) / ((1 - y).sum() + 2))

        def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
            z = w[-1] + np.bincount(rows, (w[:-1] * ratio)[place], len(y))
            value = classes @ (np.logaddexp(0, z) - y * z) + 0.5 * RIDGE * w[:-1] @ w[:-1]
            error = classes * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
            return value, np.append(np.bincount(place, error[rows], len(names)) * ratio + RIDGE * w[:-1], error.sum())

        w = minimise(loss, np.zeros(len(names) + 1), steps=40)
        return names, w[:-1] * ratio, float(w[-1])

    names, weights, _ = fit(np.ones(1 << FEATURE_BITS, bool))
    keep = np.zeros(1 << FEATURE_BITS, bool)
    keep[names[np.abs(weights) > 0.1 * np.abs(weights).max(initial=0)]] = True
    return ToxicityModel(*fit(keep))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability (0 to 1) that the whole text is toxic.

    NULL and empty texts get the score of a text without any telling n-gram.  A column named ``score`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "score"]
    text = fresh(docs, "text_to_score")
    given = docs.select(*columns, F.col(text_column).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(batch.column(len(columns))))], names=[*columns, "score"])

    schema = given.drop(text).schema.add("score", "double")
    return given.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, limit: float = 0.3) -> DataFrame:
    """``docs`` without the texts whose toxicity score is ``limit`` or more."""
    score = fresh(docs, "score")
    scored = score_toxicity(docs.withColumnRenamed("score", score) if score != "score" else docs, model)
    return scored.where(F.col("score") < limit).drop("score").select(*[F.col(score).alias("score") if c.lower() == "score" else c for c in docs.columns])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
