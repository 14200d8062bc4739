"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad.  The model weighs what a line looks like, what its neighbours look like, and how well two
labels go together; a document's quality is the share of its text, by length, that is probably in good lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fitting import labelled_sample, minimise
from tessera.llm.frames import fresh
from tessera.llm.words import text_slices, word_hashes, word_spans
from tessera.sources.tables import read_table

#: Labelled texts of either class that a model is fitted on at most.
SAMPLE = 1500
_KIND = np.zeros((256, 5), np.float32)
_KIND[65:91, 0] = 1  # upper case
_KIND[48:58, 1] = 1  # digits
_KIND[[ord(c) for c in ".,;:!?'\"()-"], 2] = 1  # punctuation of prose
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1  # other signs
_KIND[32, 4] = 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes plus 1, and each text's first line (with the total at the end)."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    firsts = np.searchsorted(starts, offsets[:-1])
    # A text that ends with a line break has an empty last line, which begins where the next text does.
    texts = np.searchsorted(breaks, offsets)
    firsts = np.arange(len(offsets)) + texts
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts
    sums = np.zeros((len(data) + 1, 5), np.float32 if len(data) < 1 << 24 else np.float64)
    np.cumsum(_KIND[data], axis=0, out=sums[1:])
    size = np.maximum(lengths, 1)[:, None]
    shares = (sums[ends] - sums[starts]) / size

    word_starts, word_ends, _ = word_spans(data, offsets)
    hashes, _ = word_hashes(data, offsets)
    own = np.searchsorted(starts, word_starts, "right") - 1
    words = np.bincount(own, minlength=len(starts))
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
    signs = np.isin(data[word_ends - 1], np.frombuffer(b"#$%&*|~=_^@", np.uint8)) if len(hashes) else again
    letters = np.bincount(own, word_ends - word_starts, len(starts))
    count = np.maximum(words, 1)
    table = np.column_stack([
        np.ones(len(starts)), shares, np.bincount(own, again, len(starts)) / count, np.bincount(own, signs, len(starts)) / count,
        np.minimum(letters / count, 30) / 10, np.log1p(words) / 5, words == 0, words <= 2, shares[:, 0] > 0.5,
    ])
    return table, lengths + 1, firsts


def with_neighbours(table: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Add the features of the line before and after; zeros at the ends of a text."""
    before, after = np.zeros_like(table), np.zeros_like(table)
    before[1:], after[:-1] = table[:-1], table[1:]
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.hstack([table, before, after])


def chains(good: np.ndarray, firsts: np.ndarray, bonds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``good`` has each line's log weight of being good (bad has 0), ``bonds`` the log weights of neighbouring labels.
    Returns the marginal of good for each line, the expected number of each pair of labels, and each text's log total.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = firsts[:-1][order], lengths[order]
    own = np.stack([np.zeros(len(good)), good], 1)
    ahead, behind = own.copy(), np.zeros_like(own)
    # Texts in order of falling length, so those that still have a k-th line come first.
    live = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=1) + 1), "right")
    for k in range(1, len(live)):
        at = start[: live[k]] + k
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + bonds[0], ahead[at - 1, 1:] + bonds[1])
    for k in range(len(live) - 1, 0, -1):
        at = start[: live[k]] + k
        on = behind[at] + own[at]
        behind[at - 1] = np.logaddexp(on[:, :1] + bonds[:, 0], on[:, 1:] + bonds[:, 1])
    last = ahead[firsts[1:] - 1]
    total = np.logaddexp(last[:, 0], last[:, 1])
    each = np.repeat(total, np.diff(firsts))
    inner = np.ones(len(good), bool)
    inner[firsts[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + bonds + (own[at] + behind[at])[:, None, :] - each[at][:, None, None]
    return np.exp(ahead[:, 1] + behind[:, 1] - each), np.exp(pairs).sum(0), total


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features, log weights of neighbouring labels, and the line from good share to log odds."""

    weights: np.ndarray
    bonds: np.ndarray
    slope: float
    level: float

    def good_shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The share of each text that is in good lines, every line counting by its length."""
        table, lengths, firsts = line_features(data, offsets)
        good, _, _ = chains(with_neighbours(table, firsts) @ self.weights, firsts, self.bonds)
        return np.add.reduceat(good * lengths, firsts[:-1]) / np.add.reduceat(lengths, firsts[:-1])

    def scores(self, column: pa.Array) -> np.ndarray:
        shares = [self.good_shares(data, offsets) for _, _, data, offsets in text_slices(column)]
        odds = self.slope * np.concatenate([np.zeros(0), *shares]) + self.level
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, for_training=None, *, each: int = SAMPLE) -> QualityModel:
    """Learn ``labels.quality`` from at most ``each`` labelled texts of either class.

    Only whole texts are labelled, so every line is taught its text's label; lines that good and bad texts share end up
    in between.  A last step fits how the share of good text turns into the probability of the label.  Without texts of
    both classes, every score is the share of good labels (one half if there are none).
    """
    for_training = F.lit(True) if for_training is None else for_training
    sample, sizes = labelled_sample(docs, labels, "quality", for_training, each)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                table, lengths, firsts = line_features(data, offsets)
                wide = np.column_stack([table, lengths]).astype(np.float32)
                places = pa.array((firsts * wide.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(places, pa.array(wide.ravel())), batch.column(1).slice(first, end - first)], names=["lines", "y"]
                )

    table = sample.withColumn("y", F.col("y").cast("int")).mapInArrow(lines, "lines array<float>, y int").toArrow()
    y = table["y"].to_numpy().astype(float)
    width = line_features(np.zeros(0, np.uint8), np.array([0, 0]))[0].shape[1]
    if len(y) == 0 or y.min() == y.max():
        share = min(max(sizes.get(1, 0) / sum(sizes.values()), 1e-6), 1 - 1e-6) if sizes else 0.5
        return QualityModel(np.zeros(3 * width), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    taught = table["lines"].combine_chunks()
    firsts = np.append(0, np.cumsum(np.asarray(pc.list_value_length(taught)) // (width + 1)))
    values = np.asarray(taught.flatten()).reshape(-1, width + 1).astype(float)
    x, lengths = with_neighbours(values[:, :width], firsts), values[:, width]
    classes = np.array([sizes[0] / (y == 0).sum(), sizes[1] / (y == 1).sum()])[y.astype(int)]
    classes /= classes.mean()
    counts = np.diff(firsts)
    # A text's lines weigh as one text together, or long texts would decide alone.
    weight = classes / counts
    line_y, line_weight = np.repeat(y, counts), np.repeat(weight, counts)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        bonds = np.array([[w[-2], 0.0], [0.0, w[-1]]])
        z = x @ w[:-2]
        good, _, total = chains(z, firsts, bonds)
        kept = np.add.reduceat(z * line_y, firsts[:-1]) + (counts - 1) * np.where(y == 1, w[-1], w[-2])
        # The pairs' expected numbers are needed with the texts' weights: take them from a small change of the bonds.
        slopes = []
        for k in (0, 1):
            more = bonds.copy()
            more[k, k] += 1e-5
            slopes.append(weight @ ((chains(z, firsts, more)[2] - total) / 1e-5 - (counts - 1) * (y == k)))
        slope = np.append(x.T @ (line_weight * (good - line_y)), slopes)
        return weight @ (total - kept) + 0.05 * w @ w, slope + 0.1 * w

    w = minimise(loss, np.zeros(x.shape[1] + 2), steps=60)
    bonds = np.array([[w[-2], 0.0], [0.0, w[-1]]])
    good, _, _ = chains(x @ w[:-2], firsts, bonds)
    share = np.add.reduceat(good * lengths, firsts[:-1]) / np.add.reduceat(lengths, firsts[:-1])

    def fit_line(v: np.ndarray) -> tuple[float, np.ndarray]:
        z = v[0] * share + v[1]
        error = classes * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
        return classes @ (np.logaddexp(0, z) - y * z) + 0.005 * v @ v, np.array([error @ share, error.sum()]) + 0.01 * v

    slope, level = minimise(fit_line, np.zeros(2))
    return QualityModel(w[:-2], bonds, float(slope), float(level))


def score_quality(docs: DataFrame, model: QualityModel, *, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability (0 to 1) that the whole text is of good quality.

    NULL and empty texts count as one empty line.  A column named ``score`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "score"]
    text = fresh(docs, "text_to_score")
    given = docs.select(*columns, F.col(text_column).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(batch.column(len(columns))))], names=[*columns, "score"])

    return given.mapInArrow(run, given.drop(text).schema.add("score", "double"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
