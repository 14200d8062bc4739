"""Align the tokens of two tokenizers on the same texts, down to the byte, and count which tokens go together.

One tokenizer is a byte-level BPE, the other a piece model with byte fallback.  Both part a text before a blank that
follows a word, so a text is aligned word by word, and each distinct word of a batch only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.frames import cut, fresh, small
from tessera.llm.words import text_slices
from tessera.session import work_dir
from tessera.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text whose words are looked up together, characters of new words that are aligned at once, and links of
#: documents that are sorted at once.
TEXT, WORDS, LINKS = 1 << 25, 1 << 19, 1 << 21
#: A blank before which a text must not be parted: at an end, beside another blank, or beside the piece model's own sign.
_BOUND = re.compile(r"^ | (?=\s|$)|▁")
_PART = re.compile(r"(?<=[^ ▁]) (?=\S)")


def words_of(text: str) -> list[str]:
    """Part a text before single blanks; the parts joined by blanks are the text."""
    return _PART.split(text) if _BOUND.search(text) else text.split(" ")


def byte_ends(sizes: np.ndarray, spans: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    A token ends where its span of characters does.  Tokens that share a character have spans that overlap or are empty;
    those end inside the character, after as many bytes as they decode to.
    """
    shared = np.append(spans[:-1, 1] > spans[1:, 0], False) | (spans[:, 0] == spans[:, 1])
    return np.where(shared, np.cumsum(sizes), places[spans[:, 1]])


class Aligner:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write a byte as itself if it is a printable Latin-1 character, the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*shown}))}
        self.bytes_a = [b""] * (max(self.a.get_vocab().values()) + 1)
        for entry, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(signs[c] for c in entry)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        # How a token is written, by what follows it: in A the next token or B's, in B the next token, group or word.
        self.names = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;\n"]

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers' tokens of a blank and the text; None if they decode to something else."""
        whole = f" {text}".encode()
        found = self.a.encode(f" {text}", add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        if text.isascii():
            # One byte for each character, so spans and decoded bytes are the same.
            b = np.array(self.b.encode(text), np.int64)
            ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b), strict=True)]
        else:
            places = np.append(np.flatnonzero(np.frombuffer(whole, np.uint8) & 0xC0 != 0x80), len(whole))
            spans = self.b.encode(text, return_type="offset_mapping")
            b = np.array(spans["ids"], np.int64)
            ends = [
                byte_ends(self.sizes[0][a], np.array(found.offsets).reshape(-1, 2), places),
                # The piece model adds the first blank itself, so its spans start one character later.
                byte_ends(self.sizes[1][b], np.array(spans["offsets"]).reshape(-1, 2) + 1, places),
            ]
        for table, ids in ((self.bytes_a, a), (self.bytes_b, b)):
            if b"".join(map(table.__getitem__, ids.tolist())) != whole:
                return None
        return a, b, *ends

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Align words, each with a blank before it.

        Returns a row for each word (tokens in A, tokens in B, groups, links), all links in order as ``A id << 32 | B id``,
        and the written groups.  A word that doesn't decode to itself has None and zeros.
        """
        found = self._tokens(" ".join(words))
        if found is None:
            if len(words) == 1:
                return np.zeros((1, 4), np.int64), np.zeros(0, np.int64), [None]
            each = [self.align([w]) for w in words]
            return np.concatenate([e[0] for e in each]), np.concatenate([e[1] for e in each]), [e[2][0] for e in each]
        a, b, ends_a, ends_b = found
        cuts, places = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)
        # Between two neighbouring ends lies the overlap of exactly one token of A with one of B.
        links = a[np.searchsorted(ends_a, places)] << 32 | b[np.searchsorted(ends_b, places)]
        last = np.cumsum([len(w.encode()) + 1 for w in words])
        counts = np.stack([np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (ends_a, ends_b, cuts, places)], 1)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        final_b = (cuts[group_b] == ends_b).astype(np.int64) + np.isin(ends_b, last)
        names = np.concatenate([2 * a + (cuts[group_a] == ends_a), 2 * len(self.bytes_a) + 3 * b + final_b])
        names = names[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        return counts, links, "".join(map(self.names.__getitem__, names.tolist())).split("\n")[:-1]

    def batches(self, words: list[str]) -> Iterator[list[str]]:
        """Runs of words that can be aligned as one text; words with blanks or the piece model's sign at an end stand alone."""
        for ascii_ in (True, False):
            run, size = [], 0
            for w in words:
                if w.isascii() is not ascii_:
                    continue
                if w.strip() != w or not w or "▁" in w:
                    yield [w]
                    continue
                run.append(w)
                size += len(w)
                if size > WORDS:
                    yield run
                    run, size = [], 0
            if run:
                yield run


@lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _distinct_links(rows: np.ndarray, words: np.ndarray, first: np.ndarray, size: np.ndarray, links: np.ndarray, n: int):
    """Distinct links of each of ``n`` texts, ascending, with how often each occurs; texts are given by their words."""
    count = size[words]
    at = np.repeat(first[words] - np.cumsum(count) + count, count) + np.arange(count.sum())
    found, names = links[at], np.repeat(rows, count)
    order = np.lexsort((found, names))
    found, names = found[order], names[order]
    new = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(names) != 0))[: len(found)])
    places = np.searchsorted(names[new], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(places, found[new]), pa.ListArray.from_arrays(places, np.diff(np.append(new, len(found))).astype(np.int32))


def _aligned(byte_file: str, piece_file: str, names: list[str]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            for begin, end, _, _ in text_slices(batch.column(0), TEXT):
                texts = batch.column(0).slice(begin, end - begin).to_pylist()
                index: dict[str, int] = {}
                rows = [np.array([index.setdefault(w, len(index)) for w in words_of(t)] if t else [], np.int64) for t in texts]
                given = list(index)
                order, counts, links, written = [], [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)], []
                for run in both.batches(given):
                    found = both.align(run)
                    order += [index[w] for w in run]
                    counts.append(found[0]), links.append(found[1]), written.extend(found[2])
                # From the order of aligning to the order of the index.
                place = np.empty(len(given), np.int64)
                place[order] = np.arange(len(given))
                counts, links = np.concatenate(counts), np.concatenate(links)
                first = np.cumsum(counts[:, 3]) - counts[:, 3]
                rows = [place[r] for r in rows]
                lost = np.array([w is None for w in written], bool)
                rows = [r[:0] if lost[r].any() else r for r in rows]
                sums = np.array([counts[r].sum(0) for r in rows])
                digests = [hashlib.sha256(";".join([written[i] for i in r.tolist()]).encode()).hexdigest() if len(r) else "" for r in rows]
                at = 0
                while at < len(rows):
                    upto = max(at + 1, at + int(np.searchsorted(np.cumsum(sums[at:, 3]), LINKS)))
                    some = rows[at:upto]
                    whose = np.repeat(np.arange(len(some)), [len(r) for r in some])
                    found = _distinct_links(whose, np.concatenate(some), first, counts[:, 3], links, len(some))
                    kept = batch.slice(begin + at, len(some)).columns[1:]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, *(pa.array(sums[at:upto, k]) for k in range(4)), pa.array(digests[at:upto], pa.string()), *found], names=names
                    )
                    at = upto

    return task


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, *, text_column: str = "text") -> DataFrame:
    """Align the tokens of every text, and score each text by how usual its token pairs are in the whole corpus.

    A text is encoded with a blank before it.  Where tokens of both tokenizers end at the same byte, the text is cut; the
    tokens between two cuts are a group.  A token of A (``byte_file``) and one of B (``piece_file``) are linked if their
    bytes overlap.  Added to ``docs``, whose text column is left out:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links of the text
    - ``groups_sha256``: digest of the groups, written as ``a1,a2|b1;a3|b2`` with the ids in order
    - ``count_sum``: for all links, in how many texts of the corpus their pair of ids is linked, added up
    - ``n_best``: links whose pair is, by that number, the most frequent one of its A id

    NULL and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens: zeros and an empty
    digest.  Added columns replace those of the same name.  Both files must be readable at the same path everywhere.
    Pairs are counted from a stored table of each text's distinct links, so texts are encoded once.
    """
    added = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
    docs = docs.drop("count_sum", "n_best", *added)
    row, pairs, times = fresh(docs, "row"), fresh(docs, "pairs"), fresh(docs, "times")
    given = docs.select(text_column, *[c for c in docs.columns if c.lower() != text_column.lower()])
    given = given.withColumn(row, F.monotonically_increasing_id())
    schema = given.drop(text_column).schema
    for name, kind in {**added, pairs: ArrayType(LongType()), times: ArrayType(IntegerType())}.items():
        schema = schema.add(name, kind)
    stored = work_dir(docs.sparkSession, "aligned")
    given.mapInArrow(_aligned(byte_file, piece_file, schema.names), schema).write.option("compression", "zstd").parquet(stored)
    texts = docs.sparkSession.read.schema(schema).parquet(stored)

    counts = cut(texts.select(F.explode(pairs).alias("pair")).groupBy("pair").count())
    top = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    ranked = counts.join(top, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    links = texts.select(F.col(row).alias("row"), F.inline(F.arrays_zip(F.col(pairs).alias("pair"), F.col(times).alias("times"))))
    scores = links.join(small(cut(ranked)), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")
    )
    scores = scores.withColumnRenamed("row", row)
    return texts.drop(pairs, times).join(scores, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])


def token_links(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a piece model align on each document, from the files in ``folder``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
