"""Remove passages that occur more than once anywhere in a corpus, down to the byte.

A full suffix array of the corpus would need a record for every byte.  Here, sample suffixes stand in for their
neighbourhood: every window of 400 bytes holds one sample suffix, chosen by content alone, so equal windows hold equal
samples at the same place.  The suffixes of the windows are sorted into buckets by the text that follows their sample.
Where all windows around a sample recur together (the long ties), the bucket is settled at once; the others are cut into
smaller runs of windows and sorted again, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import cut, fresh, small
from tessera.llm.words import SLICE, U, mix, prefix_sums, span_hashes, text_slices
from tessera.sources.tables import read_table

#: Windows around a sample that are sorted as one, from the first round to the last.  Half the window length at first
#: means that a sample is chosen by half a window of text.
RUNS = (0.5, 8, 1)
_PLACE = U((1 << 28) - 1)


def sample_runs(data: np.ndarray, offsets: np.ndarray, length: int, reach: int) -> np.ndarray:
    """Runs of windows that share a sample suffix: rows of first window, last window and sample.

    A window's sample is the place, among its first ``reach`` bytes, whose next ``length - reach + 1`` bytes have the
    smallest hash.  Windows never cross texts.
    """
    n, size = len(data) - length + 1, length - reach + 1
    if n < 1:
        return np.zeros((0, 3), np.int64)
    at = np.arange(len(data) - size + 1)
    least = (span_hashes(prefix_sums(data), at, at + size) & ~_PLACE) | at.astype(np.uint64)
    step = 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    sample = (np.minimum(least[:n], least[reach - step : reach - step + n]) & _PLACE).astype(np.int64)
    windows = np.flatnonzero(at[:n] + length <= np.repeat(offsets[1:], np.diff(offsets))[:n])
    if not len(windows):
        return np.zeros((0, 3), np.int64)
    cuts = np.flatnonzero((np.diff(sample[windows]) != 0) | (np.diff(windows) != 1)) + 1
    first = windows[np.append(0, cuts)]
    return np.stack([first, windows[np.append(cuts, len(windows)) - 1], sample[first]], 1)


def _parts(data: np.ndarray, offsets: np.ndarray, runs: np.ndarray | None, length: int) -> Iterator[tuple]:
    """The bytes of a slice, a very long text in parts: where the part begins, its bytes, its offsets and its runs of windows.

    A part goes on as far as its last windows reach.  A run that is cut between two parts is only sorted more finely.
    """
    if len(data) <= 2 * SLICE:
        yield 0, data, offsets, runs
        return
    for base in range(0, len(data) - length + 1, SLICE):
        # Given runs begin in the part, and their last window begins less than one window length later.
        part = data[base : base + SLICE + (length - 1 if runs is None else 2 * length)]
        own = None if runs is None else runs[(runs[:, 0] >= base) & (runs[:, 0] < base + SLICE)] - base
        yield base, part, np.array([0, len(part)]), own


def _sorted_runs(length: int, run: int, given: bool):
    """Cut runs of windows into pieces of at most ``run``; hash what all windows of a piece share, and all they span."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                runs = None
                if given:
                    lists = batch.column(2).slice(a, b - a)
                    runs = np.asarray(lists.flatten()).reshape(-1, 3) + np.repeat(
                        offsets[:-1], np.asarray(pc.list_value_length(lists)) // 3
                    )[:, None]
                for base, data, offsets, rows in _parts(data, offsets, runs, length):
                    first, last, sample = (sample_runs(data, offsets, length, run) if rows is None else rows).T
                    low, high = (sample - last) // run, (sample - first) // run
                    piece = np.repeat(low, high - low + 1) + np.arange((high - low + 1).sum()) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
                    first, last, sample = (np.repeat(x, high - low + 1) for x in (first, last, sample))
                    first, last = np.maximum(first, sample - piece * run - run + 1), np.minimum(last, sample - piece * run)
                    sums = prefix_sums(data)
                    start = sample - piece * run
                    core = mix(span_hashes(sums, start, start + length - run + 1) + piece.astype(np.uint64))
                    whole = span_hashes(sums, first, last + length) if len(first) else core
                    own = np.searchsorted(offsets, first, "right") - 1
                    own = np.minimum(own, len(offsets) - 2)
                    keys = np.asarray(batch.column(0).slice(a, b - a))[own]
                    places = (x - offsets[own] + base for x in (first, last, sample))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (keys, core.view(np.int64), whole.view(np.int64), *places)],
                        names=["key", "core", "whole", "first", "last", "sample"],
                    )

    return task


def _joined(length: int):
    """Turn each text's repeated runs of windows into separate, ascending spans of bytes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(1):
                runs = np.asarray(runs.values).reshape(-1, 2)
                runs = runs[np.argsort(runs[:, 0])]
                reach = np.maximum.accumulate(runs[:, 1] + length)
                new = np.append(True, runs[1:, 0] > reach[:-1])
                spans.append(np.stack([runs[new, 0], reach[np.append(new[1:], True)]], 1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], names=["key", "spans"])

    return task


def repeated_spans(texts: DataFrame, length: int = 400) -> DataFrame:
    """Spans of repeated bytes: ``key`` and ``spans`` (start, end, start, end...), one row for each text that has any.

    ``texts`` has ``key``, a hash of the text, and ``text``.  Equal texts share a key, and each row counts.
    """
    found, open_ = None, None
    for run in RUNS:
        run = int(run * length) if run < 1 else run
        given = texts if open_ is None else texts.join(small(open_, lists="runs"), "key")
        pieces = given.mapInArrow(
            _sorted_runs(length, run, open_ is not None), "key long, core long, whole long, first long, last long, sample long"
        )
        buckets = pieces.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed"))
        met = cut(pieces.join(small(cut(buckets.where("n > 1").drop("n"))), "core"))
        # Settled: the bucket's windows are all alike, or at least this run of them recurs.
        ties = met.where("mixed").groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "sample")).alias("one"))
        ties = cut(ties)
        again = met.where("mixed").join(ties.where("n > 1").select("core", "whole"), ["core", "whole"])
        settled = met.where("not mixed").select("key", "first", "last").union(again.select("key", "first", "last"))
        found = settled if found is None else found.union(settled)
        # Open: one of each kind goes on, as the others may share a part of its windows.
        open_ = ties.select("one.*").groupBy("key").agg(F.flatten(F.collect_list(F.array("first", "last", "sample"))).alias("runs"))
        open_ = cut(open_)
        if open_.isEmpty():
            break
    runs = found.distinct().groupBy("key").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("runs"))
    return cut(runs.mapInArrow(_joined(length), "key long, spans array<long>"))


def remove_repeats(docs: DataFrame, length: int = 400, *, text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text) and ``removed`` (start, end, start, end... of what is gone).

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same text or another.
    All occurrences go, the first one too; overlapping ones count, and strings never cross texts.  Texts are taken as
    UTF-8, so a cut may part a character.  NULL counts as empty.  Columns of the names above are replaced.

    Very long texts are searched in parts of a megabyte, so that a task needs little more memory than the text itself.
    """
    docs = docs.drop("kept", "removed")
    key, spans = fresh(docs, "key"), fresh(docs, "spans")
    texts = docs.where(F.octet_length(text_column) >= length).select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))
    found = repeated_spans(texts, length)
    found = small(found.toDF(key, spans), lists=spans)
    joined = docs.withColumn(key, F.xxhash64(text_column)).join(found, key, "left").drop(key)
    body = F.coalesce(F.encode(text_column, "UTF-8"), F.lit(b""))
    gone = F.coalesce(spans, F.array().cast("array<long>"))
    # The kept parts lie between the end of one span and the start of the next.
    edges = F.concat(F.array(F.lit(0).cast("long")), gone, F.array(F.octet_length(body).cast("long")))
    parts = F.transform(
        F.sequence(F.lit(0), F.size(edges) - 2, F.lit(2)),
        lambda i: F.substring(body, (F.get(edges, i) + 1).cast("int"), (F.get(edges, i + 1) - F.get(edges, i)).cast("int")),
    )
    kept = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part))
    return joined.withColumns({"kept": F.when(F.size(gone) > 0, kept).otherwise(body), "removed": gone}).drop(spans)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when every passage of 400 bytes that occurs twice is gone."""
    left = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.octet_length("kept").cast("long").alias("n_kept"),
        (F.size("removed") > 0).alias("has_repeats"),
    )
