import hashlib
import random
from collections import Counter

from tessera.llm.repeats import remove_repeats, repeated_passages
from tests.conftest import data_root


def left_by_hand(texts, length):
    """Count all strings of the length, and drop the bytes of those that occur twice."""
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(b, gone, strict=True) if not g)).hexdigest()))
    return out


def test_documents_match_all_strings(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    expected = dict(zip((r.doc_id for r in docs), left_by_hand([r.text for r in docs], 400), strict=True))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages(spark, root).collect()}
    assert found == expected
    assert sum(r[1] for r in found.values()) > 0


def test_every_edge_of_invented_passages(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("abcdefgh éß\n", k=n))
    passages = [noise(n) for n in (39, 40, 41, 60, 200)]
    texts = [None, "", "é", noise(40), "ab" * 300, "der " * 30, "x" * 40, "x" * 41]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [noise(rng.randint(0, 90)), p[a : a + rng.randint(20, 200)]]
        texts.append("".join(parts))
    texts += texts[20:30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `key` string").repartition(4)
    found = {}
    for r in remove_repeats(docs, 40).collect():
        size = len((r.text or "").encode())
        found[r.doc_id] = (size, size - len(r.kept), len(r.removed) // 2, hashlib.sha256(bytes(r.kept)).hexdigest())
    assert [found[i] for i in range(len(texts))] == left_by_hand(texts, 40)
    assert remove_repeats(docs.limit(0), 40).collect() == []


def test_very_long_texts_are_searched_in_parts(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh", k=n))
    one, two = noise(500), noise(90)
    # The passages lie across the ends of the first and the second megabyte.
    long = noise((1 << 20) - 250) + one + noise((1 << 20) - 530) + two + noise(400_000) + two
    texts = [long, noise(70) + one + noise(70), two[5:80], noise(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (len(r.text), len(r.text) - len(r.kept), len(r.removed) // 2, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in remove_repeats(docs, 40).collect()}
    assert [found[i] for i in range(len(texts))] == left_by_hand(texts, 40)
    assert found[0][1:3] == (680, 3)
