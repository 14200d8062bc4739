"""Find e-mail and IP addresses, card and phone numbers: fixed patterns first, then a skip-chain conditional random field.

The patterns give up where two numbers run into each other or a number is written oddly.  The field labels every mark (a word
with a digit or ``@``) of a text.  Neighbouring marks influence each other, and so do distant marks that repeat each other, so
that a number found once is found everywhere.  What the patterns found is fixed; belief propagation settles the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fitting import minimise
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labels of a mark: nothing, the first mark of each kind, and further marks of a card or phone number.
LABELS = ("none", *KINDS, "more card", "more phone")
#: Texts with marks that the field is fitted on at most, and rounds of messages at most.
SAMPLE, ROUNDS = 6000, 30
#: The least probability of a label for a span to be added.
SURE = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only at the first digit of a run finds the same matches and keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[A-Za-z0-9._%+@()-]+")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a card number of 13 to 19 digits has the right check digit."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of all that the patterns find, in this order."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append((0, start, done))
        at = text.find("@", max(done, at + 1))
    if _DIGIT.search(text):
        digits = lambda m: "".join(_DIGIT.findall(m[0]))
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if passes_luhn(digits(m))]
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


@dataclass
class Marks:
    """The marks of some texts as a graph: places, features, labels by the patterns, and edges to neighbours and repeats."""

    text: np.ndarray
    places: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(word: str) -> list[float]:
    digits = "".join(_DIGIT.findall(word))
    parts = word.strip("().-%_+").split(".")
    n = len(digits)
    letters = any(c.isalpha() for c in word)
    _, at, domain = word.partition("@")
    return [
        1, "@" in word, bool(at) and "." in domain.strip("."), letters, n == 0, 1 <= n <= 2, n == 3, n == 4, 5 <= n <= 12, 13 <= n <= 19, n > 19,
        passes_luhn(digits) and not letters, 13 <= n <= 19 and not letters, word.startswith("+"), word.startswith("(") and ")" in word, n == 7 and "-" in word,
        len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts), len(parts) > 1,
    ]


def read_marks(texts: list[str], found: list[list[tuple[int, int, int]]]) -> Marks:
    """The marks of ``texts``, given what the patterns found in each."""
    rows, places, features, labels, chain, skip = [], [], [], [], [], []
    for row, (text, spans) in enumerate(zip(texts, found, strict=True)):
        last, seen, started = None, {}, set()
        if "@" not in text and not _DIGIT.search(text):
            continue
        for m in _MARK.finditer(text):
            word = m[0]
            if word.isalpha() or not ("@" in word or _DIGIT.search(word)):
                continue
            node, (a, b) = len(rows), m.span()
            label = next((s for s in spans if s[1] < b and a < s[2]), None)
            rows.append(row), places.append((a, b)), features.append(_features(word))
            labels.append(0 if label is None else label[0] + 1 + (2 if label in started and label[0] > 1 else 0))
            started.add(label)
            if last is not None and text[last:a].strip(" ") == "":
                chain.append((node - 1, node))
            last = b
            digits = "".join(_DIGIT.findall(word))
            # Only long marks are telling enough to agree with their repeats; each is tied to the one before.
            key = word.lower().strip("().-%_+") if "@" in word or len(digits) < 7 else digits
            if len(key) >= 7:
                if key in seen:
                    skip.append((seen[key], node))
                seen[key] = node
    edges = lambda pairs: np.array(pairs, np.int64).reshape(-1, 2)
    table = np.array(features, float).reshape(len(rows), -1) if rows else np.zeros((0, len(_features("0"))))
    return Marks(np.array(rows, np.int64), edges(places), table, np.array(labels, np.int64), edges(chain), edges(skip))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass(frozen=True)
class PersonalDataModel:
    """Weights of the features for each label, of neighbouring labels, and of the same label on repeated marks."""

    weights: np.ndarray
    bonds: np.ndarray
    repeat: float

    def beliefs(self, marks: Marks, rounds: int = ROUNDS) -> np.ndarray:
        """Probability of each label of each mark, by loopy belief propagation; what the patterns found is certain."""
        n, k = len(marks.text), len(LABELS)
        own = marks.features @ self.weights
        fixed = np.flatnonzero(marks.labels)
        own[fixed] = -50.0
        own[fixed, marks.labels[fixed]] = 0.0
        # Every edge carries a message in each direction.
        source = np.concatenate([marks.chain[:, 0], marks.chain[:, 1], marks.skip[:, 0], marks.skip[:, 1]])
        target = np.concatenate([marks.chain[:, 1], marks.chain[:, 0], marks.skip[:, 1], marks.skip[:, 0]])
        c, s = len(marks.chain), len(marks.skip)
        back = np.concatenate([np.arange(c) + c, np.arange(c), 2 * c + s + np.arange(s), 2 * c + np.arange(s)])
        same = self.repeat * np.eye(k)
        messages = np.zeros((len(source), k))
        gathered = lambda: own + np.stack([np.bincount(target, messages[:, j], n) for j in range(k)], 1)
        for _ in range(rounds if len(source) else 0):
            rest = gathered()[source] - messages[back]
            new = np.concatenate([
                _log_sum(rest[:c, :, None] + self.bonds, 1),
                _log_sum(rest[c : 2 * c, :, None] + self.bonds.T, 1),
                _log_sum(rest[2 * c :, :, None] + same, 1),
            ])
            new -= new.max(1, keepdims=True)
            change = np.abs(new - messages).max()
            # Half a step at a time keeps loops from swinging.
            messages = (new + messages) / 2
            if change < 1e-4:
                break
        total = gathered()
        return np.exp(total - _log_sum(total, 1)[:, None])

    def added(self, texts: list[str], found: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
        """Spans that the field adds to those in ``found``; they overlap none of them."""
        marks, out = read_marks(texts, found), [[] for _ in texts]
        if not len(marks.text):
            return out
        beliefs = self.beliefs(marks)
        best = np.where((beliefs.max(1) >= SURE) & (marks.labels == 0), beliefs.argmax(1), 0)
        tied = np.zeros(len(best), bool)
        tied[marks.chain[:, 1]] = True
        spans: list[list[int]] = []
        for i in np.flatnonzero(best).tolist():
            kind, more = (best[i] - 3, True) if best[i] > 4 else (best[i] - 1, False)
            a, b = marks.places[i]
            if more and tied[i] and spans and spans[-1][0] == i - 1 and spans[-1][1] == kind:
                spans[-1][0], spans[-1][3] = i, b
            else:
                spans.append([i, kind, a, b])
        for i, kind, a, b in spans:
            text, row = texts[marks.text[i]], marks.text[i]
            word = text[a:b]
            start = a + len(word) - len(word.lstrip(".-%_)" if kind == 3 else "().-%_+"))
            end = b - len(word) + len(word.rstrip("().-%_+"))
            if start < end and not any(s < end and start < e for _, s, e in found[row]):
                out[row].append((int(kind), int(start), int(end)))
        return out


def fit_personal_data(docs: DataFrame, *, texts: int = SAMPLE, text_column: str = "text") -> PersonalDataModel:
    """Learn from what the patterns find in at most ``texts`` texts with marks, picked by a hash of the text.

    The weights maximise the probability of each mark's label given those around it (pseudo-likelihood).
    """
    text = F.col(text_column)
    some = docs.select(text.alias("text")).where(text.rlike("[0-9@]")).orderBy(F.xxhash64("text"), F.length("text")).limit(texts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0).to_pylist()
            marks = read_marks(given, [pattern_spans(t) for t in given])
            columns = [marks.features.ravel(), marks.labels, marks.chain.ravel(), marks.skip.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([c.astype(float)]) for c in columns], names=["x", "y", "chain", "skip"])

    parts = some.repartition(8).mapInArrow(read, "x array<double>, y array<double>, chain array<double>, skip array<double>").collect()
    k, width = len(LABELS), len(_features("0"))
    starts = np.cumsum([0, *(len(p.y) for p in parts)])
    joined = lambda name, shift: np.concatenate([np.zeros(0), *(np.array(p[name]) + s * shift for p, s in zip(parts, starts, strict=False))])
    x, y = joined("x", 0).reshape(-1, width), joined("y", 0).astype(int)
    chain, skip = (joined(name, 1).reshape(-1, 2).astype(int) for name in ("chain", "skip"))
    around = np.zeros((len(y), k))
    np.add.at(around, (skip[:, 0], y[skip[:, 1]]), 1)
    np.add.at(around, (skip[:, 1], y[skip[:, 0]]), 1)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bonds, repeat = w[: width * k].reshape(width, k), w[width * k : -1].reshape(k, k), w[-1]
        scores = x @ weights + repeat * around
        np.add.at(scores, chain[:, 1], bonds[y[chain[:, 0]]])
        np.add.at(scores, chain[:, 0], bonds[:, y[chain[:, 1]]].T)
        total = _log_sum(scores, 1)
        error = np.exp(scores - total[:, None])
        value = (total - scores[np.arange(len(y)), y]).sum() + 0.05 * w @ w
        error[np.arange(len(y)), y] -= 1
        bond = np.zeros((k, k))
        np.add.at(bond, y[chain[:, 0]], error[chain[:, 1]])
        np.add.at(bond.T, y[chain[:, 1]], error[chain[:, 0]])
        return value, np.concatenate([(x.T @ error).ravel(), bond.ravel(), [(error * around).sum()]]) + 0.1 * w

    start = np.zeros((width + k) * k + 1)
    w = minimise(loss, start, steps=150) if len(y) else start
    if not y.any():
        # Nothing to learn from: the field adds nothing.
        return PersonalDataModel(np.eye(width, k) * 50, np.zeros((k, k)), 0.0)
    return PersonalDataModel(w[: width * k].reshape(width, k), w[width * k : -1].reshape(k, k), float(w[-1]))


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, model: PersonalDataModel, *, text_column: str = "text") -> DataFrame:
    """Personal data of every text: ``docs`` without its text column, with the columns

    - ``n_email``, ``n_ip``, ``n_card``, ``n_phone``: how much of each kind the patterns find
    - ``base_sha256``: digest of the patterns' spans, written as in ``spans``
    - ``spans``: all spans, with those that the field adds, as ``kind:start:end`` in code points, joined by commas

    The patterns take the leftmost matches of a kind that don't overlap.  NULL counts as an empty text, which has no spans.
    Existing columns of these names are replaced.
    """
    counts = [f"n_{kind}" for kind in KINDS]
    docs = docs.drop(*counts, "base_sha256", "spans")
    given = docs.select(text_column, *[c for c in docs.columns if c.lower() != text_column.lower()])
    schema = given.drop(text_column).schema
    for name in counts:
        schema = schema.add(name, "long")
    schema = schema.add("base_sha256", "string").add("spans", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(0).to_pylist()]
                found = [pattern_spans(t) for t in texts]
                spans = [a + b for a, b in zip(found, model.added(texts, found), strict=True)]
                columns = [pa.array([sum(s[0] == k for s in f) for f in found], pa.int64()) for k in range(len(KINDS))]
                digests = pa.array([hashlib.sha256(_written(f).encode()).hexdigest() for f in found])
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns, digests, pa.array([_written(s) for s in spans])], names=schema.names)

    return given.mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_personal_data(docs, fit_personal_data(docs))
