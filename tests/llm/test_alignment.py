import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest

from tessera.llm.alignment import BYTE_FILE, PIECE_FILE, align_tokens, aligner, token_links, words_of
from tests.conftest import data_root

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)


def aligned_by_hand(texts, files):
    """Encode whole texts, look up which two tokens hold each byte."""
    both = aligner(*files)
    results, seen = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = both.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        if not text or b"".join(both.bytes_a[i] for i in a) != whole or b"".join(both.bytes_b[i] for i in b) != whole:
            results.append(None)
            continue
        spans = []
        for ids, table in ((a, both.bytes_a), (b, both.bytes_b)):
            at, found = 0, []
            for i in ids:
                found.append((i, at, at := at + len(table[i])))
            spans.append(found)
        holders = [[i for i, s, e in side for _ in range(s, e)] for side in spans]
        starts = {s for side in spans for _, s, _ in side}
        links = [pair for at, pair in enumerate(zip(*holders, strict=True)) if at in starts]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        parts = [["" for _ in cuts] for _ in spans]
        for side, part in zip(spans, parts, strict=True):
            for i, _, e in side:
                k = bisect_left(cuts, e)
                part[k] += f",{i}" if part[k] else str(i)
        groups = ["|".join(both) for both in zip(*parts, strict=True)]
        seen.update(set(links))
        results.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = {}
    for (a, _), n in seen.items():
        most[a] = max(most.get(a, 0), n)
    return [
        (r[0], r[1], r[2], len(r[3]), sum(seen[p] == most[p[0]] for p in r[3]), sum(seen[p] for p in r[3]), hashlib.sha256(r[4].encode()).hexdigest())
        if r
        else (0, 0, 0, 0, 0, 0, "")
        for r in results
    ]


def test_documents_match_whole_texts(spark, files):
    root = data_root("sf0.001")
    docs = [r for r in spark.read.parquet(f"{root}/documents.parquet").collect() if len(r.text or "") < 3000]
    table = spark.createDataFrame([(r.doc_id, r.text) for r in docs], "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in align_tokens(table, *files).collect()}
    assert [found[r.doc_id] for r in docs] == aligned_by_hand([r.text for r in docs], files)


def test_odd_texts(spark, files):
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\n b", "a \n b", "\ta  b", "a  b", "▁b a", "a ▁", "x▁ y ▁▁z",
        "<|endoftext|> <s> </s> <unk> <0x41>", "漢字 カタカナ 😀😀 \U0001f9d1‍\U0001f33e é é", "it's they'll 'tis", "a" * 3000, "\x00 \x1c x",
        "word " * 400, "word " * 400, "　 x\r\n y", "1 22 333 4,444.5", "ſ ﬁ Å",
    ]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, `row` long, n_a string")
    rows = align_tokens(docs.repartition(3), *files).collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rows}
    assert [found[i] for i in range(len(texts))] == aligned_by_hand(texts, files)
    assert {r.row for r in rows} == set(range(len(texts)))
    assert align_tokens(docs.limit(0), *files).collect() == []
    assert all(" ".join(words_of(t)) == t for t in texts if t)


def test_every_document_has_a_row(spark, files):
    root = data_root("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = token_links(spark, root, os.path.dirname(files[0])).collect()
    assert len(rows) == docs.count()
    assert all(r.n_groups <= min(r.n_a, r.n_b) and r.n_best <= r.n_links for r in rows)
